"""Split trips into a trusted table and a quarantine table that holds every rejected record.

Each record is assigned the first matching ``outcome``:

===============  ==========================================================================
``not_in_year``  a timestamp is null or outside the year
``copy``         exact duplicate; applies to all but one of a set of identical records
``void``         the total is negative
``voided``       cancelled by a void; each void cancels at most one trip
``implausible``  the duration, distance or total is null or outside the valid range
``trusted``      none of the above
===============  ==========================================================================

Most records pass the initial checks and are written directly to the trusted table. Only suspect
records are staged for deduplication and void matching.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripmill.functions.calendar import month_of
from tripmill.functions.measures import round_to_cents
from tripmill.jobs.monthly_table import read_monthly_table, write_monthly_table
from tripmill.models.limits import is_valid_amount, is_valid_distance, is_valid_duration
from tripmill.operators.copies import deduplicate_with_counts, with_duplicate_candidates
from tripmill.operators.prepare import rejection_reason, with_duration, within_year
from tripmill.operators.trip_sets import TripYear
from tripmill.operators.voids import void_match_keys, is_void, with_void_candidates
from tripmill.schema import PICKUP, TRIP_COLUMNS, TRIP_SCHEMA
from tripmill.sources.storage import exists, write_line
from tripmill.sources.tables import YearSource, open_year
from tripmill.workspace import materialize, new_scratch_path

TRUSTED = "trusted"
NOT_IN_YEAR = "not_in_year"

QUARANTINE_SCHEMA = StructType([*TRIP_SCHEMA, StructField("outcome", StringType())])

# Duplicates of a record are written in blocks of this size to distribute them across tasks.
COPIES_PER_BLOCK = 10_000


def _is_plausible() -> Column:
    is_valid = (
        is_valid_duration() & is_valid_distance() & is_valid_amount("total_amount")
    )
    return F.coalesce(is_valid, F.lit(False))


def _split_trusted_records(trips: TripYear) -> tuple[DataFrame, DataFrame, int]:
    """Return the clean records, the materialized suspect records and the input row count."""
    in_year_df = trips.kept()
    observation = Observation()
    # The write below collects this count. It has no shuffle, so retried tasks count only once.
    input_df = trips.records.observe(observation, F.count("*").alias("records"))
    flagged_df = with_void_candidates(
        with_duplicate_candidates(input_df, in_year_df, "may_repeat"), in_year_df
    )
    is_out_of_year = rejection_reason(trips.year).isNotNull()
    is_suspect = (
        is_out_of_year | F.col("may_repeat") | F.col("may_pair") | ~_is_plausible()
    )
    duration_df = with_duration(flagged_df)
    suspect_df = materialize(
        duration_df.filter(is_suspect).select(*flagged_df.columns), "doubtful"
    )
    return (
        duration_df.filter(~is_suspect).select(*TRIP_COLUMNS),
        suspect_df,
        observation.get["records"],
    )


def _expand_duplicates(deduped_df: DataFrame) -> DataFrame:
    duplicate_count = F.col("copies") - 1
    offsets = F.sequence(F.lit(0), duplicate_count - 1, F.lit(COPIES_PER_BLOCK))
    block_size = F.least(duplicate_count - F.col("start"), F.lit(COPIES_PER_BLOCK))
    num_partitions = int(
        deduped_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    blocks_df = (
        deduped_df.filter(duplicate_count > 0)
        .withColumn("start", F.explode(offsets))
        .repartition(num_partitions)
    )
    return blocks_df.withColumn("copy", F.explode(F.sequence(F.lit(1), block_size)))


def _with_outcome(deduped_df: DataFrame) -> DataFrame:
    """Add ``outcome`` to deduplicated in-year records, shuffling only void match candidates."""
    match_window = Window.partitionBy(*void_match_keys())
    row_number = F.row_number().over(match_window.orderBy(is_void(), *TRIP_COLUMNS))
    is_cancelled = row_number <= F.count_if(is_void()).over(match_window)
    df = deduped_df.filter("may_pair").withColumn("cancelled", is_cancelled)
    df = df.union(
        deduped_df.filter("NOT may_pair").withColumn("cancelled", F.lit(False))
    )
    is_valid = _is_plausible()
    outcome = (
        F.when(is_void(), "void")
        .when(F.col("cancelled"), "voided")
        .when(is_valid, TRUSTED)
    )
    return with_duration(df).withColumn("outcome", outcome.otherwise("implausible"))


def _aggregate_by_outcome(trusted_df: DataFrame, quarantine_df: DataFrame) -> DataFrame:
    combined_df = quarantine_df.union(trusted_df.select(*TRIP_COLUMNS, F.lit(TRUSTED)))
    month = F.when(F.col("outcome") != NOT_IN_YEAR, month_of(PICKUP.time))
    return combined_df.groupBy("outcome", month.alias(PICKUP.month)).agg(
        F.count("*").alias("record_count"),
        round_to_cents(F.sum("total_amount")).alias("amount"),
    )


class CuratedTrips:
    """The trusted and quarantine tables for one year, stored in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._marker = f"{folder}/_PUBLISHED"
        self._validated_totals: DataFrame | None = None

    def publish(self, trips: TripYear) -> None:
        """Write both tables to a new folder and publish them if input and output counts match."""
        if exists(self.spark, self.folder):
            raise FileExistsError(f"{self.folder} already exists.")
        clean_df, suspect_df, input_count = _split_trusted_records(trips)
        deduped_df = deduplicate_with_counts(
            within_year(suspect_df, trips.year), may_repeat="may_repeat"
        )
        classified_df = materialize(
            _with_outcome(deduped_df).select(*QUARANTINE_SCHEMA.names), "judged"
        )

        trusted_df = clean_df.union(
            classified_df.filter(F.col("outcome") == TRUSTED).drop("outcome")
        )
        write_monthly_table(
            TripYear(trusted_df, trips.zones, trips.year), f"{self.folder}/trusted"
        )
        out_of_year_df = suspect_df.filter(rejection_reason(trips.year).isNotNull())
        (
            classified_df.filter(F.col("outcome") != TRUSTED)
            .union(_expand_duplicates(deduped_df).select(*TRIP_COLUMNS, F.lit("copy")))
            .union(out_of_year_df.select(*TRIP_COLUMNS, F.lit(NOT_IN_YEAR)))
            .write.parquet(f"{self.folder}/quarantine")
        )

        totals_df = materialize(_aggregate_by_outcome(*self._tables()), "totals")
        output_count = sum(row.record_count for row in totals_df.collect())
        if output_count != input_count:
            raise ValueError(
                f"Not published: {input_count} records were read, but {output_count} were stored."
            )
        write_line(self.spark, self._marker, str(output_count))
        self._validated_totals = totals_df

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the prepared trusted trips and the quarantined records with their outcomes."""
        if not exists(self.spark, self._marker):
            raise FileNotFoundError(f"Nothing has been published in {self.folder}.")
        return self._tables()

    def totals(self) -> DataFrame:
        """Return record counts and amounts by outcome and, for in-year records, by month."""
        tables = self.read()
        return (
            _aggregate_by_outcome(*tables)
            if self._validated_totals is None
            else self._validated_totals
        )

    def _tables(self) -> tuple[DataFrame, DataFrame]:
        quarantine_df = self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            f"{self.folder}/quarantine"
        )
        return read_monthly_table(self.spark, f"{self.folder}/trusted"), quarantine_df


def curated_trip_table(spark: SparkSession, source: YearSource) -> DataFrame:
    """Publish the trusted and quarantine tables to a new folder and return their control totals."""
    curated = CuratedTrips(spark, new_scratch_path(spark, "curated"))
    curated.publish(open_year(spark, source))
    return curated.totals()
