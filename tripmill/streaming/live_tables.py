"""Tables maintained incrementally from a stream of trip records.

Each has its own folder, with the data in ``table`` and the query progress in ``checkpoint``::

    revenue = LiveHourlyRevenue(spark, "/data/live/revenue")
    revenue.start(TripYear(read_csv_stream(spark, "/data/landing"), zones), "1 minute")
    revenue.read().show()
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripmill.functions.calendar import at_hour, date_of, hour_of
from tripmill.functions.measures import round_to_cents
from tripmill.jobs.monthly_table import read_monthly_table
from tripmill.operators.aggregates import count_by
from tripmill.operators.lookup import fits_broadcast
from tripmill.operators.ranking import sort_zone_counts, zone_counts
from tripmill.operators.trip_sets import TripYear
from tripmill.schema import PICKUP, PREPARED_SCHEMA
from tripmill.sources.partitioned import SMALL_ROW_GROUPS, unsorted_writes
from tripmill.sources.storage import exists
from tripmill.sources.versioned_table import VersionedTable
from tripmill.workspace import cached

# Kept low: each state partition writes a file per micro-batch, and state is at most a few megabytes.
STATE_PARTITIONS = 4


@contextmanager
def _override_shuffle_partitions(spark: SparkSession, count: int) -> Iterator[None]:
    config_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(config_key)
    spark.conf.set(config_key, count)
    try:
        yield
    finally:
        spark.conf.set(config_key, original_value)


class LiveTable(ABC):
    """A stored table in ``folder`` and the streaming query that maintains it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table_folder = f"{folder}/table"
        self.checkpoint_folder = f"{folder}/checkpoint"

    def start(
        self, trips: TripYear, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on the streaming records of ``trips``, resuming from the checkpoint.

        With a trigger interval such as ``"1 minute"``, the query runs until it is stopped. Without
        one, it processes the available files and then terminates.
        """
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self._writer(trips).option(
            "checkpointLocation", self.checkpoint_folder
        )
        return writer.trigger(**trigger).start()

    def run(self, trips: TripYear, trigger_interval: str | None = None) -> None:
        """Like :meth:`start`, but block until the query terminates."""
        self.start(trips, trigger_interval).awaitTermination()

    def catch_up(self, trips: TripYear) -> None:
        """Process the files that have arrived since the last run, blocking until done."""
        self.run(trips)

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""

    @abstractmethod
    def _writer(self, trips: TripYear) -> DataStreamWriter:
        """Build the streaming query and configure its sink."""


class LivePreparedTrips(LiveTable):
    """Prepared trips, appended to a Parquet table partitioned by pickup month."""

    def run(self, trips: TripYear, trigger_interval: str | None = None) -> None:
        # A file sink reads the session config on every micro-batch, not at query start.
        with unsorted_writes(self.spark):
            super().run(trips, trigger_interval)

    def read(self) -> DataFrame:
        if not exists(self.spark, self.table_folder):
            return self.spark.createDataFrame([], PREPARED_SCHEMA)
        return read_monthly_table(self.spark, self.table_folder)

    def _writer(self, trips: TripYear) -> DataStreamWriter:
        writer = (
            trips.prepared().writeStream.format("parquet").partitionBy(PICKUP.month)
        )
        return writer.options(**SMALL_ROW_GROUPS).option("path", self.table_folder)


class LiveAggregate(LiveTable):
    """Running totals. Each micro-batch writes totals rather than deltas, so retries are idempotent.

    ``state_partitions`` cannot change after the first start. It does not limit file scan
    parallelism, and is ignored when the lookup is too large to broadcast and needs a shuffle join.
    """

    schema: str
    partition = "0"

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int = STATE_PARTITIONS
    ):
        super().__init__(spark, folder)
        self.state_partitions = state_partitions
        self.table = VersionedTable(
            spark, self.table_folder, self.schema, self.partition
        )

    def start(
        self, trips: TripYear, trigger_interval: str | None = None
    ) -> StreamingQuery:
        if not fits_broadcast(trips.zones):
            return super().start(trips, trigger_interval)
        # A streaming query copies the session config when it starts.
        with _override_shuffle_partitions(self.spark, self.state_partitions):
            return super().start(trips, trigger_interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _publish_all(self, totals_df: DataFrame) -> DataStreamWriter:
        writer = totals_df.writeStream.outputMode("complete")
        return writer.foreachBatch(
            lambda batch_df, _: self.table.replace_partitions(batch_df)
        )


class LiveTripsByMonth(LiveAggregate):
    """Trip counts per pickup month, regardless of source file."""

    schema = "pu_month int, trip_count bigint"

    def _writer(self, trips: TripYear) -> DataStreamWriter:
        return self._publish_all(count_by(trips, [PICKUP.month]))


class LivePickupZones(LiveAggregate):
    """The pickup zone ranking. State is keyed by ID only, so lookup corrections update the labels."""

    schema = (
        "pu_borough string, pu_zone string, zone_count bigint, pu_location_id bigint,"
        " trip_count bigint"
    )

    def read(self) -> DataFrame:
        return sort_zone_counts(self.table.read(), PICKUP)

    def _writer(self, trips: TripYear) -> DataStreamWriter:
        return self._publish_all(zone_counts(trips, PICKUP))


class LiveHourlyRevenue(LiveAggregate):
    """Trip count and revenue per hour and pickup borough. Late data updates earlier hours."""

    schema = (
        "hour_start timestamp_ntz, pu_borough string, trip_count bigint, revenue double"
    )
    partition = "month(hour_start)"

    def read(self) -> DataFrame:
        return self.table.read().withColumn("revenue", round_to_cents("revenue"))

    def _writer(self, trips: TripYear) -> DataStreamWriter:
        day = date_of(PICKUP.time).alias("day")
        hour = hour_of(PICKUP.time).alias("hour")
        hour_start = at_hour("day", "hour").alias("hour_start")
        totals_df = (
            trips.zoned(PICKUP)
            .groupBy(day, hour, PICKUP.borough)
            .agg(
                F.count("*").alias("trip_count"), F.sum("total_amount").alias("revenue")
            )
            .select(hour_start, PICKUP.borough, "trip_count", "revenue")
        )
        return totals_df.writeStream.outputMode("update").foreachBatch(self._upsert)

    def _upsert(self, batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df) as changes_df:
            self.table.upsert(changes_df, ["hour_start", PICKUP.borough])
