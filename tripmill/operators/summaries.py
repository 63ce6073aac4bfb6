"""Pre-aggregate trips at several grains in a single scan that many reports can share.

Counts, sums, minimums and maximums can be re-aggregated. A report therefore gets the same result
from a summary as from the trips, provided that the summary's grain includes every column that the
report groups or filters by.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.measures import EFFICIENCY, measure
from tripmill.operators.key_codes import KeyCode, substitute_key_codes
from tripmill.operators.lookup import estimate_size_bytes
from tripmill.operators.trip_sets import PreparedTrips, TripSet
from tripmill.sources.storage import (
    SUCCESS_MARKER_OPTIONS,
    is_committed,
    read_line,
    write_line,
)
from tripmill.workspace import new_scratch_path

Grain = tuple[str, ...]

# A summary stores the min and max of the first three measures, and the sum and count of all six.
MIN_MAX_COLUMNS = ("trip_distance", "trip_duration", "total_amount")
SUM_COLUMNS = (*MIN_MAX_COLUMNS, "tip_amount", "passenger_count", EFFICIENCY)

# Summaries up to this size on disk are read as one partition, so reports on them need no shuffle.
SINGLE_TASK_BYTES = 32 * 1024 * 1024


class TripSummary(PreparedTrips):
    """Trips pre-aggregated to one row per combination of a grain's columns."""

    def count(self, column: str | None = None) -> Column:
        if column in SUM_COLUMNS:
            return F.zeroifnull(F.sum(f"count_{column}"))
        return self.count_if(F.isnotnull(column) if column else F.lit(True))

    def count_if(self, condition: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, F.col("count_trips"))))

    def sum(self, column: str) -> Column:
        return F.sum(f"sum_{column}")

    def mean(self, column: str) -> Column:
        return F.try_divide(self.sum(column), self.count(column))

    def max(self, column: str) -> Column:
        return F.max(f"max_{column}")

    def min(self, column: str) -> Column:
        return F.min(f"min_{column}")


def _build_aggregations() -> dict[str, Column]:
    aggregations = {"count_trips": F.count("*")}
    for name in SUM_COLUMNS:
        value = measure(name)
        aggregations |= {f"sum_{name}": F.sum(value), f"count_{name}": F.count(value)}
    for name in MIN_MAX_COLUMNS:
        aggregations |= {f"max_{name}": F.max(name), f"min_{name}": F.min(name)}
    return aggregations


def _grouping_id(grain: Sequence[str], columns: Sequence[str]) -> int:
    """Return Spark's grouping id for a grain: one bit per column, set if the column is excluded."""
    return int("".join("0" if column in grain else "1" for column in columns), 2)


def _decode_keys(summary_df: DataFrame, code: KeyCode) -> DataFrame:
    """Decode ``code`` into its label columns, preserving labels decoded from other codes."""
    renames = {
        name: f"{name}_earlier"
        for name in code.stands_for
        if name in summary_df.columns
    }
    decoded_df = code.decode(summary_df.withColumnsRenamed(renames))
    merged_labels = {
        name: F.coalesce(name, temp_name) for name, temp_name in renames.items()
    }
    return decoded_df.withColumns(merged_labels).drop(*renames.values())


def summarize(
    trips: TripSet | DataFrame, grains: Sequence[Grain], path: str | None = None
) -> dict[Grain, TripSummary]:
    """Aggregate the trips at each grain in one scan, and write to a new or scratch directory.

    Raw trips are grouped by integer codes; zone and weekday names are decoded after aggregation.
    """
    trips = PreparedTrips(trips) if isinstance(trips, DataFrame) else trips
    codes_by_grain = {grain: trips.codes_for(grain) for grain in dict.fromkeys(grains)}
    codes = {
        code.column: code
        for grain_codes in codes_by_grain.values()
        for code in grain_codes
    }.values()
    keys_by_grain = {
        grain: substitute_key_codes(grain, grain_codes)
        for grain, grain_codes in codes_by_grain.items()
    }
    columns = list(
        dict.fromkeys(column for keys in keys_by_grain.values() for column in keys)
    )
    grouping_ids = {
        grain: _grouping_id(keys, columns) for grain, keys in keys_by_grain.items()
    }
    grouping_sets = {
        grouping_ids[grain]: keys for grain, keys in keys_by_grain.items()
    }.values()

    df = trips.groupable()
    for code in codes:
        df = code.encode(df)
    summary_df = df.groupingSets(list(grouping_sets), *columns).agg(
        *(expr.alias(name) for name, expr in _build_aggregations().items()),
        F.grouping_id().alias("grain"),
    )
    for code in codes:
        summary_df = _decode_keys(summary_df, code)

    spark = summary_df.sparkSession
    path = path or new_scratch_path(spark, "summary")
    write_line(
        spark,
        f"{path}/layout.json",
        json.dumps([summary_df.schema.toDDL(), [*grouping_ids.items()]]),
    )
    summary_df.write.options(**SUCCESS_MARKER_OPTIONS).partitionBy("grain").parquet(
        f"{path}/cells"
    )
    return read_summaries(spark, path)


def read_summaries(spark: SparkSession, path: str) -> dict[Grain, TripSummary]:
    """Read the summaries that :func:`summarize` wrote to ``path``; return ``{}`` if uncommitted."""
    if not is_committed(spark, f"{path}/cells"):
        return {}
    schema, grouping_ids = json.loads(read_line(spark, f"{path}/layout.json"))
    summary_df = spark.read.schema(schema).parquet(f"{path}/cells")
    agg_cols = list(_build_aggregations())
    is_small = estimate_size_bytes(summary_df) <= SINGLE_TASK_BYTES
    summaries = {}
    for grain, grouping_id in grouping_ids:
        grain_df = summary_df.filter(F.col("grain") == grouping_id).select(
            *grain, *agg_cols
        )
        grain_df = grain_df.coalesce(1) if is_small else grain_df
        # Without the alias, a filter could still resolve the null columns of the other grains.
        summaries[tuple(grain)] = TripSummary(grain_df.alias("summary"))
    return summaries
