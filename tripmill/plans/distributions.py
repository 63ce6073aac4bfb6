"""Summary statistics that are robust to outliers: quantiles and sigma-clipped means."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import HOURS_PER_DAY
from tripmill.functions.measures import duration_seconds
from tripmill.operators.clipping import sigma_clip
from tripmill.operators.prepare import with_zones
from tripmill.operators.quantiles import sketch_quantiles
from tripmill.schema import PICKUP
from tripmill.sources.tables import ReportSource, YearSource, open_trips, open_year


def approx_trip_quantiles(spark: SparkSession, source: YearSource) -> DataFrame:
    """Estimate the p50, p90 and p99 of distance, duration and total amount per pickup borough."""
    trips = open_year(spark, source)
    measures = {
        "distance": F.col("trip_distance"),
        "duration": duration_seconds(),
        "total": F.col("total_amount"),
    }
    return sketch_quantiles(
        with_zones(trips.kept(), trips.zones, PICKUP),
        ["pu_borough"],
        measures,
        {"p50": 0.5, "p90": 0.9, "p99": 0.99},
    )


def clipped_total_by_hour(
    spark: SparkSession, source: ReportSource, *, sigmas: float = 5.0
) -> DataFrame:
    """Return the mean and range of total amounts per pickup hour after sigma-clipping outliers."""
    trips = open_trips(spark, source)
    amount_counts = trips.group(
        ["pu_hour", "total_amount"], F.isnotnull("total_amount"), trips=trips.count()
    )
    clipped = sigma_clip(
        amount_counts.toDF("group_no", "value", "weight"), HOURS_PER_DAY, sigmas
    )
    return clipped.toDF(
        "pu_hour", "kept_count", "clipped_count", "avg_total", "min_total", "max_total"
    )
