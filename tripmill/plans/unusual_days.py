"""Detect daily demand anomalies, such as storms and holidays, against a same-weekday baseline."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmill.functions.calendar import month_start
from tripmill.schema import PICKUP
from tripmill.sources.tables import YearSource, open_year

NEARBY_WEEKS = 4

# A count is anomalous if its deviation exceeds both this fraction of the baseline and, to rule out
# random noise, this many Poisson standard deviations.
MIN_SHARE = 0.25
MIN_DEVIATIONS = 3


def _median(sorted_values: Column) -> Column:
    lower, upper = (
        F.shiftright(F.size(sorted_values) - offset, 1) for offset in (1, 0)
    )
    return (sorted_values[lower] + sorted_values[upper]) / 2


def unusual_demand_days(spark: SparkSession, source: YearSource) -> DataFrame:
    """Count pickups per borough and date, and flag unusually high or low counts.

    The baseline, ``usual_trips``, is the median for the same weekday over the four weeks before and
    after, limited to the year. Dates without trips count as 0, and the null borough is included.
    """
    trips = open_year(spark, source)
    counts = trips.group(
        [PICKUP.borough, PICKUP.month, PICKUP.day], trips=trips.count()
    )
    date_entry = F.struct(
        F.make_date(F.lit(trips.year), PICKUP.month, PICKUP.day), "trips"
    )
    year_start, next_year = (F.lit(month_start(trips.year, month)) for month in (1, 13))
    daily_counts = (
        counts.groupBy(PICKUP.borough)
        .agg(F.map_from_entries(F.collect_list(date_entry)).alias("by_date"))
        .withColumn(
            "pickup_date", F.explode(F.sequence(year_start, F.date_sub(next_year, 1)))
        )
        .withColumn(
            "trip_count", F.zeroifnull(F.try_element_at("by_date", "pickup_date"))
        )
        .drop("by_date")
    )

    window = Window.partitionBy(PICKUP.borough, F.weekday("pickup_date")).orderBy(
        "pickup_date"
    )
    frames = (
        window.rowsBetween(-NEARBY_WEEKS, -1),
        window.rowsBetween(1, NEARBY_WEEKS),
    )
    nearby_counts = F.sort_array(
        F.concat(*(F.collect_list("trip_count").over(frame) for frame in frames))
    )
    baseline = F.col("usual_trips")
    threshold = F.greatest(MIN_SHARE * baseline, MIN_DEVIATIONS * F.sqrt(baseline + 1))
    delta = F.col("trip_count") - baseline
    status = (
        F.when(delta > threshold, "high")
        .when(delta < -threshold, "low")
        .otherwise("normal")
    )
    return (
        daily_counts.withColumn("nearby", nearby_counts)
        .withColumn("usual_trips", _median(F.col("nearby")))
        .withColumn("status", status)
        .drop("nearby")
    )
