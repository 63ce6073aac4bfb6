"""Read and write reports as CSV folders, with a header in every file.

Commas, quotes, newlines and leading or trailing spaces are preserved on a round trip. Null and the
empty string are both written as an empty field, which is read back as null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmill.sources.storage import SUCCESS_MARKER_OPTIONS, list_names, read_line

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}


def write_report(report_df: DataFrame, folder: str, overwrite: bool = False) -> None:
    """Write ``report_df`` to ``folder``, which must not exist unless ``overwrite`` is set.

    Each partition becomes one file, so reading the files in name order preserves the sort order.
    """
    if len(report_df.columns) == 1:
        # A single null would become a blank line, which readers skip. An empty string is written as "".
        (column_name,) = report_df.columns
        report_df = report_df.select(
            F.coalesce(report_df[0].cast("string"), F.lit("")).alias(column_name)
        )
    mode = "overwrite" if overwrite else "errorifexists"
    report_df.write.mode(mode).options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(
        folder
    )


def read_report(
    spark: SparkSession, folder: str | Sequence[str], schema: StructType | str
) -> DataFrame:
    """Read one or more folders written by :func:`write_report`, mapping fields by position."""
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS, multiLine="true")
    return reader.csv(folder if isinstance(folder, str) else list(folder))


def read_header(spark: SparkSession, folder: str) -> list[str]:
    """Return the column names of a saved report without triggering a Spark job."""
    part_file = next(
        name for name in list_names(spark, folder) if name.endswith(".csv")
    )
    return read_line(spark, f"{folder}/{part_file}").split(",")
