"""Trip counts and revenue by date and pickup zone, updated incrementally as trip files arrive.

Each load scans only the new files and rewrites only the affected month partitions. The updated
totals and the loaded file names are committed atomically, so loads are idempotent: repeating a
load or retrying an interrupted one never counts a file twice.
"""

import posixpath
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.calendar import date_of
from tripmill.functions.literals import create_names_df
from tripmill.functions.measures import round_to_cents
from tripmill.operators.prepare import within_year
from tripmill.schema import DEFAULT_YEAR, PICKUP
from tripmill.sources.csv_files import is_trip_file, read_trips, trip_files
from tripmill.sources.versioned_table import VersionedTable
from tripmill.workspace import cached

_SCHEMA = "pickup_date date, pu_location_id bigint, trip_count bigint, revenue double"


def _aggregate_daily_totals(trips_df: DataFrame) -> DataFrame:
    return trips_df.groupBy(
        date_of(PICKUP.time).alias("pickup_date"), PICKUP.location
    ).agg(F.count("*").alias("trip_count"), F.sum("total_amount").alias("revenue"))


def _merge_totals(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    return (
        existing_df.unionByName(incoming_df)
        .groupBy("pickup_date", PICKUP.location)
        .agg(F.sum("trip_count").alias("trip_count"), F.sum("revenue").alias("revenue"))
    )


class DailySummary:
    """The daily summary table for one year, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, year: int = DEFAULT_YEAR):
        self.spark = spark
        self.year = year
        self.table = VersionedTable(
            spark, folder, _SCHEMA, partition="month(pickup_date)"
        )

    def read(self) -> DataFrame:
        """Return ``trip_count`` and ``revenue`` by ``pickup_date`` and ``pu_location_id``."""
        return self.table.read().withColumn("revenue", round_to_cents("revenue"))

    def loaded_files(self) -> DataFrame:
        """Return the ``file_name`` of every file loaded into the summary."""
        return self.table.read_inputs().toDF("file_name")

    def merge(self, files: Iterable[str]) -> list[str]:
        """Merge the ``*.csv`` files whose names are not yet recorded, and return those names."""
        paths_by_name = {posixpath.basename(path): path for path in files}
        candidates_df = create_names_df(
            self.spark, "file_name", filter(is_trip_file, paths_by_name)
        )
        new_files_df = candidates_df.join(self.loaded_files(), "file_name", "left_anti")
        names = sorted(name for (name,) in new_files_df.collect())
        if not names:
            return []
        trips_df = within_year(
            read_trips(self.spark, [paths_by_name[name] for name in names]), self.year
        )
        with cached(_aggregate_daily_totals(trips_df)) as incoming_df:
            merged_df = _merge_totals(self.table.read_around(incoming_df), incoming_df)
            self.table.replace_partitions(
                merged_df, inputs=create_names_df(self.spark, "name", names)
            )
        return names

    def merge_folder(self, trip_folder: str) -> list[str]:
        """Merge the files in ``trip_folder`` that have not been loaded yet."""
        return self.merge(trip_files(self.spark, trip_folder))
