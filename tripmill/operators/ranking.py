"""Sorting and top-k over grouped rows. Ties are always broken, so results are deterministic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.operators.trip_sets import TripSet
from tripmill.schema import Side


def rank_order(metric_col: str, tiebreakers: Sequence[str]) -> list[Column]:
    """Return a sort order of ``metric_col`` descending, ``tiebreakers`` ascending, nulls last."""
    return [
        F.desc_nulls_last(metric_col),
        *(F.asc_nulls_last(column) for column in tiebreakers),
    ]


def sort_descending(
    df: DataFrame, metric_col: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Sort ``df`` by :func:`rank_order`."""
    return df.orderBy(*rank_order(metric_col, tiebreakers))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    metric_col: str,
    tiebreakers: Sequence[str],
    k: int,
) -> DataFrame:
    """Return the top ``k`` rows per group by :func:`rank_order`, with a 1-based ``position``.

    Spark also applies the limit before the shuffle, so a task emits at most ``k`` rows per group.
    """
    window = Window.partitionBy(*keys).orderBy(*rank_order(metric_col, tiebreakers))
    return df.withColumn("position", F.row_number().over(window)).filter(
        F.col("position") <= k
    )


def most_common(
    trips: TripSet, keys: Sequence[str], value_col: str, label_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent non-null ``value_col`` per group; ties go to the smallest value.

    ``label_cols`` are functionally dependent on ``value_col`` and are returned with it.
    """
    counts = trips.group(
        [*keys, value_col, *label_cols],
        F.isnotnull(value_col),
        trip_count=trips.count(),
    )
    return top_per_group(counts, keys, "trip_count", [value_col], k=1).drop("position")


def zone_counts(
    trips: TripSet, side: Side, where: Column | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Return borough, zone, ``zone_count``, id and ``trip_count`` per location id on one side.

    ``where`` filters the trips and ``by`` adds grouping keys. Ids that share a name stay separate,
    and the null id has a count of 0. ``zone_count`` equals ``trip_count`` when the zone name is
    non-null and is 0 otherwise, which exposes missing lookup entries.
    """
    keys = [side.borough, side.zone, side.location, *by]
    counts = trips.group(keys, where, trip_count=trips.count(side.location))
    zone_count = F.when(F.isnotnull(side.zone), F.col("trip_count")).otherwise(0)
    return counts.select(
        side.borough,
        side.zone,
        zone_count.alias("zone_count"),
        side.location,
        "trip_count",
        *by
    )


def sort_zone_counts(
    counts: DataFrame, side: Side, by: Sequence[str] = ()
) -> DataFrame:
    """Sort the result of :func:`zone_counts` by descending trip count."""
    return sort_descending(
        counts, "trip_count", [side.borough, side.zone, side.location, *by]
    )


def zone_ranking(
    trips: TripSet,
    side: Side,
    where: Column | None = None,
    by: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Return :func:`zone_counts` by descending trip count, with an optional global ``limit``."""
    ranking = sort_zone_counts(zone_counts(trips, side, where, by), side, by)
    return ranking if limit is None else ranking.limit(limit)
