"""Row count audit of the trip CSV files, using the same parser as the loader.

The audit has one row per ``*.csv`` file. ``data_lines`` counts the lines that produce a row, and is
the sum of ``missing_time``, ``outside_year`` and ``kept``. ``wrong_width`` counts the data lines
with too few or too many fields, which are still loaded.
"""

import posixpath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.literals import create_names_df
from tripmill.operators.prepare import MISSING_TIME, OUTSIDE_YEAR, rejection_reason
from tripmill.schema import DEFAULT_YEAR, TRIP_SCHEMA
from tripmill.sources.csv_files import TRIP_FILE_SUFFIX, read_data_lines, trip_files
from tripmill.sources.csv_lines import is_blank, with_parsed_fields


def _build_audit_conditions(year: int) -> dict[str, Column]:
    """Map each audit column to a predicate for the lines it counts. Null lines never match."""
    reason = rejection_reason(year)
    conditions = {
        "data_lines": F.lit(True),
        "wrong_width": ~F.col("right_width"),
        MISSING_TIME: reason.eqNullSafe(MISSING_TIME),
        OUTSIDE_YEAR: reason.eqNullSafe(OUTSIDE_YEAR),
        "kept": reason.isNull(),
    }
    return {
        name: F.isnotnull("line") & condition for name, condition in conditions.items()
    }


def audit_line_archive(archive_df: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Audit trip files stored as a table with ``LINE_SCHEMA``.

    A file's header can only be identified once all its lines have been scanned, so this counts
    every non-blank line and subtracts the first one's contribution in the same aggregation.
    """
    line_text = F.col("line_text")
    lines_df = archive_df.filter(F.col("file_name").endswith(TRIP_FILE_SUFFIX))
    lines_df = with_parsed_fields(
        lines_df.withColumn("line", F.when(~is_blank(line_text), line_text)),
        TRIP_SCHEMA,
    )
    line_number = F.when(F.isnotnull("line"), F.col("line_no"))
    return lines_df.groupBy("file_name").agg(
        *(
            (
                F.count_if(condition)
                - F.zeroifnull(F.min_by(condition.cast("int"), line_number))
            ).alias(name)
            for name, condition in _build_audit_conditions(year).items()
        )
    )


def audit_trip_folder(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Audit the trip files directly in ``folder``."""
    files = trip_files(spark, folder)
    file_names_df = create_names_df(spark, "file_name", map(posixpath.basename, files))
    lines_df = read_data_lines(spark, files).unionByName(
        file_names_df, allowMissingColumns=True
    )
    agg_exprs = (
        F.count_if(condition).alias(name)
        for name, condition in _build_audit_conditions(year).items()
    )
    return (
        with_parsed_fields(lines_df, TRIP_SCHEMA).groupBy("file_name").agg(*agg_exprs)
    )
