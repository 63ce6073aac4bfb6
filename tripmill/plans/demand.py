"""Trip demand reports by time and borough.

The ``avg_borough_*`` reports average trip counts over boroughs, and the ``avg_daily_*`` reports
over dates. Both average only groups with at least one trip. Trips whose location is null or missing
from the lookup are grouped under a null borough.
"""

from pyspark.sql import DataFrame, SparkSession

from tripmill.operators.aggregates import count_by, mean_by, mean_of_counts, share_by
from tripmill.operators.ranking import sort_descending
from tripmill.operators.trip_sets import TripSet
from tripmill.schema import DROPOFF, PICKUP, Side
from tripmill.sources.tables import ReportSource, open_trips


def trips_by_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count trips per pickup hour of the day."""
    return count_by(open_trips(spark, source), ["pu_hour"])


def trips_by_month(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count trips per pickup month."""
    return count_by(open_trips(spark, source), ["pu_month"])


def pickup_borough_share(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the trip count and percentage per pickup borough, excluding null boroughs."""
    return share_by(open_trips(spark, source), "pu_borough")


def dropoff_borough_share(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the trip count and percentage per drop-off borough, excluding null boroughs."""
    return share_by(open_trips(spark, source), "do_borough")


def _borough_hour_counts(trips: TripSet, side: Side) -> DataFrame:
    keys = [side.borough, side.hour]
    counts = count_by(trips, keys, counted=side.location)
    return sort_descending(
        counts.select(side.borough, "trip_count", side.hour), "trip_count", keys
    )


def pickups_by_borough_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count pickups with a non-null location id per borough and hour, highest first."""
    return _borough_hour_counts(open_trips(spark, source), PICKUP)


def dropoffs_by_borough_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count drop-offs with a non-null location id per borough and hour, highest first."""
    return _borough_hour_counts(open_trips(spark, source), DROPOFF)


def avg_borough_trips_by_weekday(
    spark: SparkSession, source: ReportSource
) -> DataFrame:
    """Average each weekday's yearly trips over boroughs, highest first, excluding null vendors."""
    means = mean_of_counts(
        open_trips(spark, source), ["pu_weekday"], ["pu_borough"], "vendor_id"
    )
    return sort_descending(means, "avg_trips", ["pu_weekday"])


def avg_borough_trips_by_day(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Average trip counts per day of the month over boroughs and months, excluding null vendors."""
    trips = open_trips(spark, source)
    means = mean_of_counts(trips, ["pu_day"], ["pu_borough", "pu_month"], "vendor_id")
    return means.select("avg_trips", "pu_day").orderBy("pu_day")


def avg_borough_pickups_by_hour(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Average each hour's yearly pickups over boroughs, highest first, excluding null locations."""
    means = mean_of_counts(
        open_trips(spark, source), ["pu_hour"], ["pu_borough"], "pu_location_id"
    )
    return sort_descending(means, "avg_trips", ["pu_hour"])


def avg_daily_trips_by_weekday(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean daily trip count per weekday."""
    return mean_of_counts(
        open_trips(spark, source), ["pu_weekday"], ["pu_month", "pu_day"]
    )


def avg_daily_trips_by_month(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the mean daily trip count per month."""
    return mean_of_counts(open_trips(spark, source), ["pu_month"], ["pu_day"])


def avg_daily_pickups_by_borough_hour(
    spark: SparkSession, source: ReportSource
) -> DataFrame:
    """Return the mean daily pickup count per borough and hour of the day."""
    trips = open_trips(spark, source)
    return mean_of_counts(trips, ["pu_borough", "pu_hour"], ["pu_month", "pu_day"])


def avg_passengers_by_borough_weekday_hour(
    spark: SparkSession, source: ReportSource
) -> DataFrame:
    """Return the mean passenger count per pickup borough, weekday and hour, highest first."""
    keys = ["pu_borough", "pu_weekday", "pu_hour"]
    means = mean_by(
        open_trips(spark, source), keys, "passenger_count", "avg_passengers"
    )
    return sort_descending(means, "avg_passengers", keys)
