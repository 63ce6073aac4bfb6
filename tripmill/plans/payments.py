"""Payment type, tip and revenue reports.

Payment types are reported as their codes. Revenue always means ``total_amount``, including refunds
as negative amounts. In the payment counts, a null payment type has a row with count 0.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.measures import round_to_cents
from tripmill.operators.aggregates import (
    count_by,
    mean_by,
    mean_of_subgroups,
    mean_of_distinct,
)
from tripmill.operators.ranking import sort_descending, most_common
from tripmill.sources.tables import ReportSource, open_trips

CUBE_DIMENSIONS = ("pu_borough", "pu_weekday", "pu_hour", "payment_type")

_HOUR_OF_WEEK = ("pu_weekday", "pu_hour")


def payment_counts(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count trips per payment type."""
    return count_by(open_trips(spark, source), ["payment_type"], counted="payment_type")


def payments_by_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count trips per payment type and pickup hour."""
    trips = open_trips(spark, source)
    counts = count_by(trips, ["payment_type", "pu_hour"], counted="payment_type")
    return counts.select("payment_type", "trip_count", "pu_hour")


def payments_by_borough(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count trips per pickup borough and payment type, highest first."""
    keys = ["pu_borough", "payment_type"]
    counts = count_by(open_trips(spark, source), keys, counted="payment_type")
    return sort_descending(counts, "trip_count", keys)


def top_payment_by_borough(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the most common payment type per pickup borough."""
    return most_common(open_trips(spark, source), ["pu_borough"], "payment_type")


def top_payment_by_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the most common payment type per pickup hour."""
    return most_common(open_trips(spark, source), ["pu_hour"], "payment_type")


def avg_tip_by_weekday_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean tip per pickup weekday and hour, highest first."""
    means = mean_by(open_trips(spark, source), _HOUR_OF_WEEK, "tip_amount", "avg_tip")
    return sort_descending(means, "avg_tip", _HOUR_OF_WEEK)


def avg_tip_by_borough_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean tip per pickup borough and hour."""
    return mean_by(
        open_trips(spark, source), ["pu_borough", "pu_hour"], "tip_amount", "avg_tip"
    )


def avg_total_by_weekday_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean total amount per pickup weekday and hour, highest first."""
    means = mean_by(
        open_trips(spark, source), _HOUR_OF_WEEK, "total_amount", "avg_total"
    )
    return sort_descending(means, "avg_total", _HOUR_OF_WEEK)


def avg_distinct_total_by_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean total per pickup hour, deduplicating totals within each day of the month.

    Rare large totals have the same weight as common ones. For revenue, use
    :func:`avg_revenue_by_hour`.
    """
    trips = open_trips(spark, source)
    return mean_of_distinct(trips, ["pu_hour"], ["pu_day"], "total_amount", "avg_total")


def avg_revenue_by_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean daily gross revenue per hour, over dates that have revenue in that hour."""
    trips = open_trips(spark, source)
    revenue = trips.sum("total_amount")
    return mean_of_subgroups(
        trips, ["pu_hour"], ["pu_month", "pu_day"], revenue, "avg_revenue"
    )


def trip_summary_cube(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Build a cube of trips, revenue and mean tip by borough, weekday, hour and payment type.

    ``grouped_by`` identifies each row's grouping set, distinguishing subtotals from null keys. The
    16 grouping sets are rolled up from the finest-grained aggregates to avoid expanding every trip.
    """
    trips = open_trips(spark, source)
    base_aggregates = trips.group(
        CUBE_DIMENSIONS,
        trips=trips.count(),
        paid=trips.sum("total_amount"),
        tips=trips.sum("tip_amount"),
        tipped=trips.count("tip_amount"),
    )
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(dim) == 0, dim) for dim in CUBE_DIMENSIONS)
    )
    return (
        base_aggregates.cube(*CUBE_DIMENSIONS)
        .agg(
            F.when(grouping_set == "", "all")
            .otherwise(grouping_set)
            .alias("grouped_by"),
            F.sum("trips").alias("trip_count"),
            round_to_cents(F.sum("paid")).alias("revenue"),
            F.try_divide(F.sum("tips"), F.sum("tipped")).alias("avg_tip"),
        )
        .select("grouped_by", *CUBE_DIMENSIONS, "trip_count", "revenue", "avg_tip")
    )
