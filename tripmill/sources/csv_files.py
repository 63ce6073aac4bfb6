"""Readers for the raw CSV inputs: a folder of trip files and the zone lookup file.

Blank lines (only spaces and control characters) are skipped, as is each file's header, its first
non-blank line. Every remaining line produces one row; see :mod:`.csv_lines`.
"""

import posixpath
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.trip_sets import TripYear, UncheckedTripYear
from tripmill.schema import DEFAULT_YEAR, TRIP_SCHEMA, ZONE_SCHEMA
from tripmill.sources.csv_lines import parse_lines
from tripmill.sources.storage import exists, get_qualified_uri, list_files

TRIP_FILE_SUFFIX = ".csv"

# Lines never contain a newline, so using it as the delimiter reads each line as a single field.
DATA_LINE_OPTIONS = {"header": "true", "sep": "\n", "quote": ""}
DATA_LINE_SCHEMA = "line string"

_ALIAS_PREFIX = "shown-"


def is_trip_file(name: str) -> bool:
    return name.endswith(TRIP_FILE_SUFFIX)


def is_hidden(path: str) -> bool:
    """Return whether Spark skips this file as hidden, even when given its explicit path."""
    return posixpath.basename(path).startswith((".", "_"))


def trip_files(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted paths of the trip files directly in ``folder``, which must exist."""
    if not exists(spark, folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    return [path for path in list_files(spark, folder) if is_trip_file(path)]


def escape_glob(path: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def read_data_lines(spark: SparkSession, files: Sequence[str]) -> DataFrame:
    """Return ``file_name`` and ``line`` for each data line in ``files``.

    Hidden files are read in place under an alias, through a dedicated Hadoop ViewFs mount table.
    """
    mount_table = uuid.uuid4().hex
    options = dict(DATA_LINE_OPTIONS)
    paths = []
    for index, file in enumerate(files):
        if is_hidden(file):
            alias = f"/{index}/{_ALIAS_PREFIX}{posixpath.basename(file)}"
            options[f"fs.viewfs.mounttable.{mount_table}.link.{alias}"] = (
                get_qualified_uri(spark, file)
            )
            file = f"viewfs://{mount_table}{alias}"
        paths.append(escape_glob(file))
    # Spark reports URI-encoded file names. Escape plus signs so they are not decoded as spaces.
    file_name = F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )
    is_alias = F.col("_metadata.file_path").startswith(f"viewfs://{mount_table}/")
    file_name = F.when(
        is_alias, F.substr(file_name, F.lit(len(_ALIAS_PREFIX) + 1))
    ).otherwise(file_name)
    lines_df = spark.read.schema(DATA_LINE_SCHEMA).options(**options).csv(paths)
    return lines_df.select(file_name.alias("file_name"), "line")


def read_trips(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read the ``*.csv`` files directly in a folder, or in a list of files, into one DataFrame."""
    files = (
        trip_files(spark, path)
        if isinstance(path, str)
        else [*filter(is_trip_file, path)]
    )
    return parse_lines(read_data_lines(spark, files), TRIP_SCHEMA)


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read the zone lookup file. Labels are not trimmed, and ``NA`` is not treated as null."""
    if not exists(spark, path):
        raise FileNotFoundError(f"There is no lookup file {path}.")
    return parse_lines(read_data_lines(spark, list_files(spark, path)), ZONE_SCHEMA)


def read_csv_year(
    spark: SparkSession, trip_folder: str, lookup_file: str, year: int = DEFAULT_YEAR
) -> TripYear:
    """Read one year of trips from a folder of CSV files, along with the zone lookup file."""
    return UncheckedTripYear(
        read_trips(spark, trip_folder), read_zones(spark, lookup_file), year
    )
