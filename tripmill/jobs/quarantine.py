"""Quarantine records rejected during preparation so they can be inspected and resubmitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.prepare import rejection_reason
from tripmill.operators.trip_sets import TripYear
from tripmill.sources.tables import YearSource, open_year
from tripmill.workspace import new_scratch_path


def quarantine(trips: TripYear, folder: str) -> DataFrame:
    """Write rejected records as Parquet to a new ``folder`` and return the written rows.

    Records are unchanged apart from an added ``reason`` of ``missing_time`` or ``outside_year``.
    Together with the prepared trips, they account for every input record.
    """
    flagged_df = trips.records.withColumn("reason", rejection_reason(trips.year))
    flagged_df.filter(F.isnotnull("reason")).write.parquet(folder)
    return flagged_df.sparkSession.read.schema(flagged_df.schema).parquet(folder)


def rejected_trips(spark: SparkSession, source: YearSource) -> DataFrame:
    """Quarantine rejected records in a new folder and return them with their rejection reasons."""
    return quarantine(open_year(spark, source), new_scratch_path(spark, "quarantine"))
