"""Materialize the prepared trips as a Parquet table partitioned by pickup month.

Reports can read this table instead of the raw input to skip parsing and joins. Partition pruning
lets reports that filter on a pickup season read only its three partitions.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import in_months
from tripmill.functions.measures import round_to_cents
from tripmill.operators.trip_sets import TripYear
from tripmill.schema import DROPOFF, PICKUP, PREPARED_COLUMNS, PREPARED_SCHEMA
from tripmill.sources.partitioned import write_partitioned
from tripmill.sources.storage import exists
from tripmill.sources.tables import YearSource, open_year
from tripmill.workspace import new_scratch_path


def write_monthly_table(trips: TripYear, folder: str) -> None:
    """Write the year's prepared trips to ``folder``, which must not exist.

    Each scan task writes its own files. Repartitioning by month would shuffle the whole year and
    limit write parallelism to twelve tasks.
    """
    write_partitioned(
        trips.records.sparkSession, trips.prepared().write, folder, [PICKUP.month]
    )


def reload_month(
    trips: TripYear, folder: str, month: int, allow_empty: bool = False
) -> None:
    """Overwrite one month partition from ``trips``, leaving the other partitions untouched.

    The old files are replaced only after all new files have been written. Raises ``ValueError`` if
    the year does not match the table's, or if the month has no trips and ``allow_empty`` is false.
    """
    spark = trips.records.sparkSession
    if not 1 <= month <= 12:
        raise ValueError(f"There is no month {month}.")
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no table in {folder}.")
    year_row = read_monthly_table(spark, folder).select(F.year(PICKUP.time)).first()
    if year_row and year_row[0] != trips.year:
        raise ValueError(
            f"The table in {folder} holds {year_row[0]}, not {trips.year}."
        )
    month_df = trips.prepared().filter(in_months(PICKUP.time, trips.year, month, month))
    if not month_df.isEmpty():
        writer = month_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        write_partitioned(spark, writer, folder, [PICKUP.month])
    elif allow_empty:
        # Dynamic partition overwrite would skip a month that no longer has any trips.
        partition_path = f"{folder}/{PICKUP.month}={month}"
        month_df.drop(PICKUP.month).limit(0).write.mode("overwrite").parquet(
            partition_path
        )
    else:
        raise ValueError(
            f"The input has no trips in month {month}; ask explicitly to empty it."
        )


def read_monthly_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the prepared trips, with columns in ``PREPARED_COLUMNS`` order."""
    return spark.read.schema(PREPARED_SCHEMA).parquet(folder).select(*PREPARED_COLUMNS)


def monthly_totals(prepared_df: DataFrame) -> DataFrame:
    """Compute monthly control totals for reconciling a load against its input."""
    return prepared_df.groupBy(PICKUP.month).agg(
        F.count("*").alias("trip_count"),
        round_to_cents(F.sum("total_amount")).alias("revenue"),
        F.count_if(F.isnotnull(PICKUP.zone) & F.isnotnull(DROPOFF.zone)).alias(
            "zoned_count"
        ),
        F.sum("trip_duration").alias("duration_sum"),
    )


def enriched_table_by_month(
    spark: SparkSession, source: YearSource, *, month: int = 6
) -> DataFrame:
    """Write the year to a new table, reload one month, and return the monthly control totals."""
    trips = open_year(spark, source)
    folder = new_scratch_path(spark, "monthly_table")
    write_monthly_table(trips, folder)
    reload_month(trips, folder, month, allow_empty=True)
    return monthly_totals(read_monthly_table(spark, folder))
