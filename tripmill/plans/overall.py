"""Summary metrics for the whole year. A metric is null if it has no non-null input values."""

from pyspark.sql import DataFrame, SparkSession

from tripmill.functions.measures import EFFICIENCY
from tripmill.operators.aggregates import mean_by, share_by, value_range
from tripmill.sources.tables import ReportSource, open_trips


def avg_distance(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean trip distance in miles."""
    return mean_by(open_trips(spark, source), [], "trip_distance", "avg_distance")


def avg_total(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean total amount per trip, including refunds as negative amounts."""
    return mean_by(open_trips(spark, source), [], "total_amount", "avg_total")


def avg_duration(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean trip duration in seconds, including zero and negative durations."""
    return mean_by(open_trips(spark, source), [], "trip_duration", "avg_duration")


def avg_efficiency(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean trip speed in miles per second.

    This is a mean of ratios, not a ratio of sums. Zero-duration trips are excluded.
    """
    return mean_by(open_trips(spark, source), [], EFFICIENCY, "avg_efficiency")


def avg_passengers(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean passenger count per trip."""
    return mean_by(open_trips(spark, source), [], "passenger_count", "avg_passengers")


def avg_tip(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Mean tip per trip over all payment types."""
    return mean_by(open_trips(spark, source), [], "tip_amount", "avg_tip")


def distance_range(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the maximum and minimum trip distance."""
    return value_range(open_trips(spark, source), "trip_distance", "distance")


def duration_range(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the maximum and minimum trip duration in seconds. The minimum may be negative."""
    return value_range(open_trips(spark, source), "trip_duration", "duration")


def total_range(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the maximum and minimum total amount."""
    return value_range(open_trips(spark, source), "total_amount", "total")


def vendor_share(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the trip count and percentage per meter vendor, excluding null vendors."""
    return share_by(open_trips(spark, source), "vendor_id")


def trip_overview(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the trip count and all summary means and ranges as one row, using a single scan."""
    trips = open_trips(spark, source)
    return trips.group(
        [],
        trip_count=trips.count(),
        avg_distance=trips.mean("trip_distance"),
        avg_total=trips.mean("total_amount"),
        avg_duration=trips.mean("trip_duration"),
        avg_efficiency=trips.mean(EFFICIENCY),
        avg_passengers=trips.mean("passenger_count"),
        avg_tip=trips.mean("tip_amount"),
        max_distance=trips.max("trip_distance"),
        min_distance=trips.min("trip_distance"),
        max_duration=trips.max("trip_duration"),
        min_duration=trips.min("trip_duration"),
        max_total=trips.max("total_amount"),
        min_total=trips.min("total_amount"),
    )
