"""Zone rankings by trip count: overall, by season, on weekend nights, by weekday and by payment.

Pickup reports use the pickup time and drop-off reports use the drop-off time, so one trip can be
a winter pickup and a spring drop-off. See :func:`tripmill.operators.ranking.zone_counts` for the
columns shared by the rankings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import in_season, is_nightlife, season_name
from tripmill.operators.lookup import join_lookup
from tripmill.operators.prepare import explode_trip_ends
from tripmill.operators.ranking import most_common, top_per_group, zone_ranking
from tripmill.operators.trip_sets import TripSet
from tripmill.schema import DROPOFF, PICKUP, Side
from tripmill.sources.tables import ReportSource, YearSource, open_trips, open_year

# Default row limit for the pickup and drop-off zone rankings by weekday.
WEEKDAY_RANKING_ROWS = 100_000


def pickup_zones(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank all pickup zones by trip count for the year."""
    return zone_ranking(open_trips(spark, source), PICKUP)


def dropoff_zones(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank all drop-off zones by trip count for the year."""
    return zone_ranking(open_trips(spark, source), DROPOFF)


def _season_ranking(trips: TripSet, side: Side, season: str) -> DataFrame:
    return zone_ranking(trips, side, in_season(side, season, trips.year))


def pickup_zones_spring(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank pickup zones by trip count from March to May."""
    return _season_ranking(open_trips(spark, source), PICKUP, "spring")


def pickup_zones_summer(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank pickup zones by trip count from June to August."""
    return _season_ranking(open_trips(spark, source), PICKUP, "summer")


def pickup_zones_fall(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank pickup zones by trip count from September to November."""
    return _season_ranking(open_trips(spark, source), PICKUP, "fall")


def pickup_zones_winter(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank pickup zones by trip count in January, February and December."""
    return _season_ranking(open_trips(spark, source), PICKUP, "winter")


def dropoff_zones_spring(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank drop-off zones by trip count from March to May."""
    return _season_ranking(open_trips(spark, source), DROPOFF, "spring")


def dropoff_zones_summer(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank drop-off zones by trip count from June to August."""
    return _season_ranking(open_trips(spark, source), DROPOFF, "summer")


def dropoff_zones_fall(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank drop-off zones by trip count from September to November."""
    return _season_ranking(open_trips(spark, source), DROPOFF, "fall")


def dropoff_zones_winter(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank drop-off zones by trip count in January, February and December."""
    return _season_ranking(open_trips(spark, source), DROPOFF, "winter")


def pickup_zones_nightlife(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank pickup zones by trip count on Fridays and Saturdays before 05:00 and from 20:00."""
    return zone_ranking(open_trips(spark, source), PICKUP, is_nightlife(PICKUP))


def dropoff_zones_nightlife(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Rank drop-off zones by trip count on Fridays and Saturdays before 05:00 and from 20:00."""
    return zone_ranking(open_trips(spark, source), DROPOFF, is_nightlife(DROPOFF))


def pickup_zones_by_weekday(
    spark: SparkSession, source: ReportSource, *, limit: int = WEEKDAY_RANKING_ROWS
) -> DataFrame:
    """Rank (pickup zone, weekday) pairs by trip count. ``limit`` is global, not per weekday."""
    return zone_ranking(
        open_trips(spark, source), PICKUP, by=[PICKUP.weekday], limit=limit
    )


def dropoff_zones_by_weekday(
    spark: SparkSession, source: ReportSource, *, limit: int = WEEKDAY_RANKING_ROWS
) -> DataFrame:
    """Rank (drop-off zone, weekday) pairs by trip count. ``limit`` is global, not per weekday."""
    return zone_ranking(
        open_trips(spark, source), DROPOFF, by=[DROPOFF.weekday], limit=limit
    )


def pickup_zones_by_payment(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count trips per pickup zone and payment type, highest first."""
    return zone_ranking(open_trips(spark, source), PICKUP, by=["payment_type"])


def dropoff_zones_by_payment(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Count trips per drop-off zone and payment type, highest first."""
    return zone_ranking(open_trips(spark, source), DROPOFF, by=["payment_type"])


def top_zone_by_borough_payment(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Return the most common pickup zone per borough and payment type."""
    trips = open_trips(spark, source)
    return most_common(
        trips, ["pu_borough", "payment_type"], "pu_location_id", ["pu_zone"]
    )


def dropoff_nightlife_vs_overall(
    spark: SparkSession, source: ReportSource
) -> DataFrame:
    """Count total and nightlife drop-offs per zone in a single scan."""
    trips = open_trips(spark, source)
    return trips.group(
        ["do_borough", "do_zone", "do_location_id"],
        trip_count=trips.count(),
        nightlife_count=trips.count_if(is_nightlife(DROPOFF)),
    )


def top_zones_by_season(
    spark: SparkSession, source: YearSource, *, k: int = 10
) -> DataFrame:
    """Return the top ``k`` pickup and drop-off zones per season (eight rankings) in one scan."""
    trips = open_year(spark, source)
    counts = (
        explode_trip_ends(trips.kept())
        .groupBy("side", season_name("time").alias("season"), "location_id")
        .agg(F.count("*").alias("trip_count"))
    )
    top_zones = top_per_group(
        counts, ["side", "season"], "trip_count", ["location_id"], k
    )
    return join_lookup(top_zones, trips.zones, ["location_id"]).select(
        "side", "season", "position", "location_id", "borough", "zone", "trip_count"
    )
