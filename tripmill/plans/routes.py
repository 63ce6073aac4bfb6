"""Route and origin-destination flow reports.

A route is an ordered pair of location ids. The ids may be equal or missing from the lookup, but a
trip with a null id has no route.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.calendar import at_hour, date_of, hour_of
from tripmill.functions.measures import has_route, round_to_cents, percentage
from tripmill.operators.aggregates import grand_total
from tripmill.operators.pagerank import weighted_pagerank
from tripmill.operators.prepare import explode_trip_ends
from tripmill.operators.ranking import top_per_group
from tripmill.schema import DROPOFF, PICKUP, ROUTE
from tripmill.sources.tables import ReportSource, YearSource, open_trips, open_year

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
ROUTE_SKETCH_BITS = 14


def top_routes(spark: SparkSession, source: ReportSource, *, k: int = 100) -> DataFrame:
    """Return the ``k`` busiest routes, ranked from 1, with mean distance, duration and total."""
    trips = open_trips(spark, source)
    routes = trips.group(
        ["pu_location_id", "pu_zone", "do_location_id", "do_zone"],
        has_route(),
        trip_count=trips.count(),
        avg_distance=trips.mean("trip_distance"),
        avg_duration=trips.mean("trip_duration"),
        avg_total=trips.mean("total_amount"),
    )
    return top_per_group(routes, [], "trip_count", ROUTE, k).select(
        "position", *routes.columns
    )


def borough_flows(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return each borough pair's trip count, revenue and share of its pickup borough's trips."""
    trips = open_trips(spark, source)
    flows = trips.group(
        ["pu_borough", "do_borough"],
        trip_count=trips.count(),
        revenue=round_to_cents(trips.sum("total_amount")),
    )
    total_pickups = F.sum("trip_count").over(Window.partitionBy("pu_borough"))
    return flows.withColumn("share_pct", percentage(F.col("trip_count"), total_pickups))


def zone_hourly_balance(spark: SparkSession, source: YearSource) -> DataFrame:
    """Return pickups, drop-offs and the net inflow of cabs per zone, date and hour."""
    trip_ends = explode_trip_ends(open_year(spark, source).kept())
    counts = trip_ends.groupBy(
        "location_id", date_of("time").alias("day"), hour_of("time").alias("hour")
    ).agg(
        F.count_if(F.col("side") == PICKUP.name).alias("pickups"),
        F.count_if(F.col("side") == DROPOFF.name).alias("dropoffs"),
    )
    return counts.select(
        "location_id",
        at_hour("day", "hour").alias("hour_start"),
        "pickups",
        "dropoffs",
        (F.col("dropoffs") - F.col("pickups")).alias("net_inflow"),
    )


def approx_daily_routes(spark: SparkSession, source: YearSource) -> DataFrame:
    """Return the trip count and approximate distinct route count per date.

    Each task shuffles one sketch of a few kilobytes per date, regardless of route cardinality.
    """
    sketch = F.hll_sketch_agg(
        F.when(has_route(), F.xxhash64(*ROUTE)), ROUTE_SKETCH_BITS
    )
    # The self-union makes the estimate use only the registers, so it is independent of row order.
    estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        open_year(spark, source)
        .kept()
        .groupBy(date_of(PICKUP.time).alias("pickup_date"))
        .agg(F.count("*").alias("trip_count"), estimate.alias("route_estimate"))
    )


def approx_frequent_routes(
    spark: SparkSession, source: ReportSource, *, one_in: int = 1000
) -> DataFrame:
    """Return the routes that account for at least ``1 / one_in`` of all trips with a route.

    The estimates are exact counts. Route cardinality is low enough to count in a single scan,
    whereas a frequent-items sketch would need a second scan to remove false positives.
    """
    trips = open_trips(spark, source)
    routes = trips.group(ROUTE, has_route(), trip_estimate=trips.count())
    return routes.withColumn(
        "routed_trips", grand_total(routes, "trip_estimate")
    ).filter(F.col("trip_estimate") * one_in >= F.col("routed_trips"))


def zone_flow_rank(
    spark: SparkSession, source: ReportSource, *, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank over the year's route graph, weighted by trip count."""
    trips = open_trips(spark, source)
    routes = trips.group(ROUTE, has_route(), trips=trips.count())
    ranks = weighted_pagerank(routes.toDF("source", "target", "weight"), damping)
    return ranks.toDF("location_id", "pickups", "dropoffs", "flow_rank")
