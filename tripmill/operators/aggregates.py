"""Common aggregation patterns used by the reports.

Each one scans the trips once and uses map-side partial aggregation, so a heavily skewed borough or
zone shuffles no more data than any other. Null keys form their own group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.measures import percentage
from tripmill.operators.trip_sets import TripSet


def count_by(
    trips: TripSet, keys: Sequence[str], counted: str | None = None
) -> DataFrame:
    """Return ``trip_count`` per group, counting only non-null values of ``counted`` if given."""
    if counted not in keys:
        return trips.group(keys, trip_count=trips.count(counted))
    # A grouping key is constant within its group, so the null check can run after aggregation.
    non_null_count = F.when(F.isnotnull(counted), F.col("trip_count")).otherwise(0)
    return trips.group(keys, trip_count=trips.count()).withColumn(
        "trip_count", non_null_count
    )


def mean_by(
    trips: TripSet, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the mean of ``value_col`` per group. Empty ``keys`` always yield exactly one row."""
    return trips.group(keys, **{output_col: trips.mean(value_col)})


def value_range(trips: TripSet, value_col: str, suffix: str) -> DataFrame:
    """Return one row with ``max_<suffix>`` and ``min_<suffix>`` computed from ``value_col``."""
    return trips.group(
        [],
        **{
            f"max_{suffix}": trips.max(value_col),
            f"min_{suffix}": trips.min(value_col),
        },
    )


def grand_total(grouped_df: DataFrame, column: str) -> Column:
    """Return the sum of ``column`` as a scalar subquery, for use in a projection of ``grouped_df``.

    Spark reuses the aggregation's shuffle for this subquery, so there is no second scan. Unlike an
    unpartitioned window, it does not move all groups to a single partition.
    """
    return grouped_df.agg(F.sum(column)).scalar()


def share_by(trips: TripSet, key: str) -> DataFrame:
    """Return the trip count and percentage per value of ``key``. A null key has a count of 0."""
    counts = count_by(trips, [key], counted=key)
    return counts.withColumn(
        "share_pct", percentage(F.col("trip_count"), grand_total(counts, "trip_count"))
    )


def mean_of_subgroups(
    trips: TripSet,
    keys: Sequence[str],
    subgroup_keys: Sequence[str],
    metric: Column,
    output_col: str,
) -> DataFrame:
    """Compute ``metric`` per ``keys`` and ``subgroup_keys``, then average it per ``keys``.

    Subgroups with no trips are omitted rather than counted as zero.
    """
    subgroups = trips.group([*keys, *subgroup_keys], cell=metric)
    return subgroups.groupBy(*keys).agg(F.avg("cell").alias(output_col))


def mean_of_counts(
    trips: TripSet,
    keys: Sequence[str],
    subgroup_keys: Sequence[str],
    counted: str | None = None,
) -> DataFrame:
    """Return ``avg_trips`` per ``keys``: the mean trip count across ``subgroup_keys``."""
    return mean_of_subgroups(
        trips, keys, subgroup_keys, trips.count(counted), "avg_trips"
    )


def distinct_values(trips: TripSet, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of ``columns``."""
    return count_by(trips, columns).drop("trip_count")


def mean_of_distinct(
    trips: TripSet,
    keys: Sequence[str],
    subgroup_keys: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Average ``value_col`` per ``keys`` after deduplicating its values within each subgroup."""
    distinct_df = distinct_values(trips, [*keys, *subgroup_keys, value_col])
    return distinct_df.groupBy(*keys).agg(F.avg(value_col).alias(output_col))
