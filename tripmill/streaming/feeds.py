"""Streaming file sources that read trip records from landing folders.

Files must appear atomically, so upload each to a temporary name or location and then rename it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tripmill.schema import TRIP_SCHEMA
from tripmill.sources.csv_files import (
    DATA_LINE_OPTIONS,
    DATA_LINE_SCHEMA,
    TRIP_FILE_SUFFIX,
    is_hidden,
    trip_files,
    escape_glob,
)
from tripmill.sources.csv_lines import parse_lines

# By default Spark ignores files over a week older than the newest one, such as files copied in late.
_MAX_FILE_AGE = "36500d"


def _build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def read_csv_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the ``*.csv`` files directly in ``folder``, using the same parser as the batch jobs.

    Streaming sources skip files whose names start with a dot or an underscore. To avoid silently
    missing data, this raises ``ValueError`` at startup until such files have been renamed.
    """
    if hidden_files := [path for path in trip_files(spark, folder) if is_hidden(path)]:
        raise ValueError(
            f"A stream cannot read these files; rename them: {', '.join(hidden_files)}"
        )
    reader = (
        _build_stream_reader(spark, files_per_batch)
        .schema(DATA_LINE_SCHEMA)
        .options(**DATA_LINE_OPTIONS)
    )
    # Use a glob: given the folder itself, Spark would read only subfolders if one were named key=value.
    return parse_lines(
        reader.csv(f"{escape_glob(folder)}/*{TRIP_FILE_SUFFIX}"), TRIP_SCHEMA
    )


def read_parquet_stream(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream trip records from the Parquet files in ``folder``."""
    return (
        _build_stream_reader(spark, files_per_batch).schema(TRIP_SCHEMA).parquet(folder)
    )
