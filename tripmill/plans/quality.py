"""Data quality checks for the raw files and for the trips included in reports."""

from os import PathLike

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import month_of
from tripmill.operators.copies import deduplicate_with_counts
from tripmill.operators.lookup import join_lookup
from tripmill.schema import DEFAULT_YEAR, DROPOFF, PICKUP, SIDES
from tripmill.sources.csv_audit import audit_line_archive
from tripmill.sources.tables import YearSource, open_year, read_table


def csv_load_audit(
    spark: SparkSession, folder: str | PathLike, *, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Audit every data line of each trip file in the folder's ``trip_csv_lines`` archive."""
    return audit_line_archive(read_table(spark, folder, "trip_csv_lines"), year)


def _count_records_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("copies")).otherwise(0))


def trip_quality_by_month(spark: SparkSession, source: YearSource) -> DataFrame:
    """Count prepared trips that fail each quality check per pickup month. A trip may fail several.

    Exact duplicates are detected first, with one scan for duplicate hashes and another for their
    records. Only those records are shuffled and compared on all 17 columns; the rest are
    aggregated map-side.
    """
    trips = open_year(spark, source)
    records = deduplicate_with_counts(trips.kept())
    for side in SIDES:
        known_locations = trips.zones.select("location_id", F.lit(True))
        records = join_lookup(
            records,
            known_locations.toDF(side.location, f"{side.name}_listed"),
            [side.location],
        )
    start = F.col(PICKUP.time)
    end = F.col(DROPOFF.time)
    return records.groupBy(month_of(PICKUP.time).alias("pu_month")).agg(
        F.sum("copies").alias("trip_count"),
        _count_records_where(end == start).alias("zero_duration"),
        _count_records_where(end < start).alias("negative_duration"),
        _count_records_where(F.col("trip_distance") == 0).alias("zero_distance"),
        _count_records_where(F.col("total_amount") < 0).alias("negative_total"),
        _count_records_where(F.isnull("pickup_listed")).alias("unmatched_pickup"),
        _count_records_where(F.isnull("dropoff_listed")).alias("unmatched_dropoff"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )
