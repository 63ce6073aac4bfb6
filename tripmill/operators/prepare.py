"""Prepare trip records: filter to one year, join zone names, add calendar columns and duration.

Records are rejected only on their two timestamps. Duplicates, outliers and negative values are
kept. Every step supports batch and streaming input, and none shuffles if the lookup is small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.functions.calendar import calendar_parts, in_months
from tripmill.functions.measures import duration_seconds
from tripmill.operators.lookup import join_lookup
from tripmill.schema import DEFAULT_YEAR, DROPOFF, PICKUP, PREPARED_COLUMNS, SIDES, Side

MISSING_TIME = "missing_time"
OUTSIDE_YEAR = "outside_year"


def _has_timestamps() -> Column:
    return F.isnotnull(PICKUP.time) & F.isnotnull(DROPOFF.time)


def _is_within_year(year: int) -> Column:
    return in_months(PICKUP.time, year) & in_months(DROPOFF.time, year)


def drop_missing_timestamps(trips: DataFrame) -> DataFrame:
    """Keep records that have both timestamps, regardless of year."""
    return trips.filter(_has_timestamps())


def within_year(trips: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Keep trips that start and end in ``year``; trips with a null timestamp are dropped."""
    return trips.filter(_is_within_year(year))


def rejection_reason(year: int = DEFAULT_YEAR) -> Column:
    """Return the reason :func:`within_year` drops a record, or null if it is kept."""
    return F.when(~_has_timestamps(), MISSING_TIME).when(
        ~_is_within_year(year), OUTSIDE_YEAR
    )


def alias_zone_columns(zones: DataFrame, side: Side) -> DataFrame:
    """Select the lookup's id, borough and zone, renamed to the pickup or dropoff column names."""
    return zones.select("location_id", "borough", "zone").toDF(
        side.location, side.borough, side.zone
    )


def with_zones(rows: DataFrame, zones: DataFrame, *sides: Side) -> DataFrame:
    """Left join borough and zone for the given sides. Null or unmatched ids get null labels."""
    for side in sides:
        rows = join_lookup(rows, alias_zone_columns(zones, side), [side.location])
    return rows


def with_calendar(trips: DataFrame, *sides: Side) -> DataFrame:
    """Add month, day of the month, weekday name, hour and minute for the given sides."""
    return trips.withColumns(
        {name: part for side in sides for name, part in calendar_parts(side).items()}
    )


def with_duration(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration`` in seconds, which may be negative."""
    return trips.withColumn("trip_duration", duration_seconds())


def explode_trip_ends(trips: DataFrame) -> DataFrame:
    """Unpivot pickups and dropoffs to ``side``, ``time`` and ``location_id``, dropping null ids."""
    stack_args = [F.lit(len(SIDES))]
    for side in SIDES:
        stack_args += [F.lit(side.name), side.time, side.location]
    stacked_df = trips.select(F.stack(*stack_args).alias("side", "time", "location_id"))
    return stacked_df.filter(F.isnotnull("location_id"))


def prepare(trips: DataFrame, zones: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return the year's trips with the 32 columns of ``PREPARED_SCHEMA``.

    Duplicate ids in the lookup produce one row per match.
    """
    return (
        trips.transform(within_year, year)
        .transform(with_zones, zones, *SIDES)
        .transform(with_calendar, *SIDES)
        .transform(with_duration)
        .select(*PREPARED_COLUMNS)
    )
