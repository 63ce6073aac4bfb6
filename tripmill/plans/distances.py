"""Trip distance reports by pickup hour and borough."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.aggregates import distinct_values, mean_by, mean_of_distinct
from tripmill.operators.ranking import sort_descending
from tripmill.sources.tables import ReportSource, open_trips


def avg_distance_by_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean trip distance per pickup hour."""
    return mean_by(
        open_trips(spark, source), ["pu_hour"], "trip_distance", "avg_distance"
    )


def avg_distance_by_borough_hour(
    spark: SparkSession, source: ReportSource
) -> DataFrame:
    """Return the mean trip distance per pickup borough and hour."""
    trips = open_trips(spark, source)
    return mean_by(trips, ["pu_borough", "pu_hour"], "trip_distance", "avg_distance")


def avg_distinct_distance_by_hour(
    spark: SparkSession, source: ReportSource
) -> DataFrame:
    """Return the mean distance per pickup hour, deduplicating distances within each borough.

    Rare long distances have the same weight as common short ones. Use :func:`avg_distance_by_hour`
    to weight every trip equally.
    """
    trips = open_trips(spark, source)
    return mean_of_distinct(
        trips, ["pu_hour"], ["pu_borough"], "trip_distance", "avg_distance"
    )


def distinct_distances_by_borough_hour(
    spark: SparkSession, source: ReportSource
) -> DataFrame:
    """Return the distinct trip distances per pickup borough and hour, longest first."""
    keys = ["pu_borough", "pu_hour"]
    distances = distinct_values(open_trips(spark, source), [*keys, "trip_distance"])
    return sort_descending(distances, "trip_distance", keys)
