"""Build a table of typical travel times between zones, including pairs with no direct trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.measures import duration_seconds
from tripmill.operators.shortest_paths import shortest_paths
from tripmill.operators.trip_sets import TripYear
from tripmill.schema import DROPOFF, PICKUP, ROUTE
from tripmill.sources.tables import YearSource, open_year
from tripmill.workspace import materialize, new_scratch_path

MIN_EDGE_TRIPS = 5


def _build_route_edges(trips: TripYear, min_trips: int) -> DataFrame:
    """Return the lower median duration of routes between known zones with enough trips.

    The exact median comes from a per-second histogram, so sort cost does not grow with trip volume.
    """
    histogram_df = (
        trips.kept()
        .filter(
            (F.col(PICKUP.location) != F.col(DROPOFF.location))
            & (duration_seconds() > 0)
        )
        .groupBy(*ROUTE, duration_seconds().alias("seconds"))
        .count()
    )
    route_window = Window.partitionBy(*ROUTE)
    medians_df = (
        histogram_df.withColumn(
            "so_far", F.sum("count").over(route_window.orderBy("seconds"))
        )
        .withColumn("trips", F.sum("count").over(route_window))
        .filter((F.col("trips") >= min_trips) & (2 * F.col("so_far") >= F.col("trips")))
        .groupBy(*ROUTE)
        .agg(F.min("seconds").alias("seconds"))
    )
    for join_key in ROUTE:
        medians_df = medians_df.join(
            trips.zones.select("location_id").toDF(join_key), join_key, "left_semi"
        )
    return medians_df.select(*ROUTE, "seconds").toDF("source", "target", "cost")


def write_travel_times(
    trips: TripYear, folder: str, min_trips: int = MIN_EDGE_TRIPS
) -> DataFrame:
    """Write travel times as Parquet to a new ``folder`` and return the written rows.

    A directed edge connects two zones if the route has at least ``min_trips`` trips with a positive
    duration. The output has one row per ordered pair connected by a path. ``direct_seconds`` is the
    duration of the direct edge, if any. ``fastest_seconds`` is the duration of the shortest path,
    and ``legs`` is its edge count.
    """
    edges_df = materialize(_build_route_edges(trips, min_trips), "links")
    direct_df = edges_df.withColumnRenamed("cost", "direct")
    travel_times_df = (
        shortest_paths(edges_df)
        .join(direct_df, ["source", "target"], "left")
        .select("source", "target", "direct", "cost", "legs")
        .toDF(
            "from_location_id",
            "to_location_id",
            "direct_seconds",
            "fastest_seconds",
            "legs",
        )
    )
    travel_times_df.write.parquet(folder)
    return travel_times_df.sparkSession.read.schema(travel_times_df.schema).parquet(
        folder
    )


def zone_travel_times(spark: SparkSession, source: YearSource) -> DataFrame:
    """Write typical travel times between all connected zones to a new table and return it."""
    return write_travel_times(
        open_year(spark, source), new_scratch_path(spark, "travel_times")
    )
