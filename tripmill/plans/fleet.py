"""Fleet utilization reports: peak concurrent trips and potential ride-pooling savings."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.calendar import (
    SECONDS_PER_DAY,
    to_wall_clock_seconds,
    from_wall_clock_seconds,
    date_of,
)
from tripmill.functions.measures import has_route
from tripmill.operators.prepare import with_zones
from tripmill.schema import DROPOFF, PICKUP, ROUTE
from tripmill.sources.tables import YearSource, open_year


def _seconds_to_day(second: Column) -> Column:
    return F.floor(second / SECONDS_PER_DAY)


def peak_occupied_cabs_by_day(spark: SparkSession, source: YearSource) -> DataFrame:
    """Return the peak number of concurrent trips per date and the time it was first reached.

    The peak is the minimum fleet size needed for that day. A trip is active from pickup
    (inclusive) to drop-off (exclusive), with no cap on its duration.

    Start (+1) and end (-1) events are pre-aggregated per second, so each date's running sum scales
    with the seconds in a day rather than the trip count. A trip's start event is repeated at every
    midnight it crosses, so dates can be processed independently.
    """
    start = to_wall_clock_seconds(PICKUP.time)
    end = to_wall_clock_seconds(DROPOFF.time)
    zero = F.lit(0).cast("long")
    events = F.stack(
        F.lit(2),
        start,
        F.lit(1),
        _seconds_to_day(end) - _seconds_to_day(start),
        end,
        F.lit(-1),
        zero,
    )
    net_deltas = (
        open_year(spark, source)
        .kept()
        .filter(start < end)
        .select(events.alias("second", "step", "midnights"))
        .groupBy("second", "midnights")
        .agg(F.sum("step").alias("step"))
    )
    first_day = _seconds_to_day(F.col("second"))
    days = F.sequence(first_day, first_day + F.col("midnights"))
    first_peak = F.min_by("second", F.struct(-F.col("occupied"), "second"))
    return (
        net_deltas.withColumn("day", F.explode(days))
        .withColumn("second", F.greatest("second", F.col("day") * SECONDS_PER_DAY))
        .withColumn(
            "occupied", F.sum("step").over(Window.partitionBy("day").orderBy("second"))
        )
        .filter(F.col("occupied") > 0)
        .groupBy("day")
        .agg(
            F.max("occupied").alias("peak_cabs"),
            from_wall_clock_seconds(first_peak).alias("peak_time"),
        )
        .select(date_of("peak_time").alias("service_date"), "peak_cabs", "peak_time")
    )


def _sessionize_by_day(rides: DataFrame, wait_seconds: int) -> DataFrame:
    """Return sessions per route and day with their ``first`` and ``last`` second and ride count."""
    second = F.col("second")
    day_window = Window.partitionBy(*ROUTE, "day").orderBy("second")
    # Add the day column after repartitioning to reduce the shuffle size.
    session_ends = (
        rides.repartition(*ROUTE, _seconds_to_day(second))
        .withColumn("day", _seconds_to_day(second))
        .select(
            "*",
            F.row_number().over(day_window).alias("place"),
            F.lead(second).over(day_window).alias("next"),
            F.first(second).over(day_window).alias("first_of_day"),
        )
        .filter(F.isnull("next") | (F.col("next") - second > wait_seconds))
    )
    return session_ends.select(
        *ROUTE,
        F.coalesce(F.lag("next").over(day_window), "first_of_day").alias("first"),
        second.alias("last"),
        (F.col("place") - F.lag("place", default=0).over(day_window)).alias("rides"),
    )


def _merge_sessions_across_midnight(
    sessions: DataFrame, wait_seconds: int
) -> DataFrame:
    """Merge sessions that span midnight and return session counts by pickup zone.

    Each output row represents ``chains`` sessions of ``rides`` rides each. Only sessions near
    midnight keep their drop-off location and times. The rest are already complete and are
    pre-aggregated by ride count before the shuffle.
    """
    near_midnight = _seconds_to_day(F.col("first") - wait_seconds) < _seconds_to_day(
        F.col("last") + wait_seconds
    )
    boundary_cols = [
        F.when(near_midnight, F.col(name)).alias(name)
        for name in (DROPOFF.location, "first", "last")
    ]
    session_counts = sessions.groupBy(PICKUP.location, *boundary_cols, "rides").agg(
        F.count("*").alias("chains")
    )
    route_window = Window.partitionBy(*ROUTE).orderBy("first", "rides")
    is_new_session = F.isnull("gap") | (F.col("gap") > wait_seconds)
    return (
        session_counts.withColumn(
            "gap", F.col("first") - F.lag("last").over(route_window)
        )
        .withColumn("chain", F.count_if(is_new_session).over(route_window))
        .groupBy(*ROUTE, "chain", "chains")
        .agg(F.sum("rides").alias("rides"))
    )


def ride_pooling_by_zone(
    spark: SparkSession, source: YearSource, *, wait_seconds: int = 300
) -> DataFrame:
    """Count the rides per pickup zone that could be saved by pooling rides on the same route.

    Records are deduplicated on pickup and drop-off time and zone. Two rides on a route can be
    pooled if their pickups are at most ``wait_seconds`` apart. ``poolable_rides`` counts rides with
    at least one such match, and ``saved_rides`` is the maximum number of disjoint pairs.

    Longer gaps split a route's rides into sessions, and a session of n rides yields n // 2 pairs.
    Sessions are built per date, which reduces skew by spreading the busiest route over many tasks,
    and are then merged across midnight.
    """
    trips = open_year(spark, source)
    # Deduplicate first: shuffling by route would send all duplicates of a trip to one task.
    rides = (
        trips.kept()
        .filter(has_route())
        .select(*ROUTE, PICKUP.time, DROPOFF.time)
        .distinct()
        .select(*ROUTE, to_wall_clock_seconds(PICKUP.time).alias("second"))
    )
    sessions = _merge_sessions_across_midnight(
        _sessionize_by_day(rides, wait_seconds), wait_seconds
    )
    session_metrics = {
        "ride_count": F.col("rides"),
        "poolable_rides": F.when(F.col("rides") > 1, F.col("rides")).otherwise(0),
        "saved_rides": F.expr("rides div 2"),
    }
    agg_exprs = (
        F.sum(metric * F.col("chains")).alias(name)
        for name, metric in session_metrics.items()
    )
    enriched = with_zones(
        sessions.groupBy(PICKUP.location).agg(*agg_exprs), trips.zones, PICKUP
    )
    return enriched.select(
        PICKUP.location, PICKUP.borough, PICKUP.zone, *session_metrics
    )
