"""Parse text lines into typed rows with built-in functions, for all CSV readers and the audit.

Fields are comma-separated and mapped by position. Enclosing double quotes escape commas and are
stripped. Missing, empty and malformed fields become null, and extra fields are ignored. Unlike
Spark's CSV reader, this has no limit on the number of fields, so no line can fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType, TimestampNTZType

_CSV_FIELD_PATTERN = r',(?:"((?:[^"]++|"")*+)"(?=,|\z)|([^,]*))'

# Validate the format first, because a plain cast would accept a truncated timestamp.
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def is_blank(line: Column) -> Column:
    """Return whether a line contains only spaces and control characters."""
    return ~line.rlike(r"[^\x00-\x20]")


def _split_fields(line: Column, max_fields: int) -> Column:
    """Split a line into at most ``max_fields`` fields, leaving any remainder in the last one.

    Only lines that contain a quote take the slower regex path.
    """
    # Lines never contain a newline, so it can safely replace the delimiting commas.
    unquoted = F.regexp_replace(
        F.concat(F.lit(","), line), _CSV_FIELD_PATTERN, "\n$1$2"
    )
    unescaped = F.replace(F.substr(unquoted, F.lit(2)), F.lit('""'), F.lit('"'))
    quoted_fields = F.split(unescaped, "\n", max_fields)
    return F.when(line.contains('"'), quoted_fields).otherwise(
        F.split(line, ",", max_fields)
    )


def _parse_field(position: int, data_type: DataType) -> Column:
    raw_value = F.get("fields", position)
    is_valid = (
        raw_value.rlike(_TIMESTAMP_PATTERN)
        if data_type == TimestampNTZType()
        else raw_value != ""
    )
    return F.when(is_valid, raw_value).try_cast(data_type)


def with_parsed_fields(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the ``schema`` columns parsed from ``line``, and a ``right_width`` field count check.

    NaN and infinity become null, since a single such value would corrupt any sum that includes it.
    """
    field_exprs = {
        field.name: _parse_field(position, field.dataType)
        for position, field in enumerate(schema)
    }
    timestamp_exprs = [
        field_exprs.pop(f.name).alias(f.name)
        for f in schema
        if f.dataType == TimestampNTZType()
    ]
    # Predicate pushdown inlines an expression into every filter on its result, but stops at a
    # generator. This way lines are split once, and timestamps, which all jobs filter on, parsed once.
    df = lines_df.withColumn(
        "fields", F.explode(F.array(_split_fields(F.col("line"), len(schema) + 1)))
    )
    if timestamp_exprs:
        df = df.select("*", F.inline(F.array(F.struct(*timestamp_exprs))))
    double_columns = [field.name for field in schema if field.dataType == DoubleType()]
    return (
        df.withColumns(field_exprs | {"right_width": F.size("fields") == len(schema)})
        .withColumns(
            {
                name: F.when(F.abs(name) < float("inf"), F.col(name))
                for name in double_columns
            }
        )
        .drop("fields")
    )


def parse_lines(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse each ``line`` of a batch or streaming DataFrame into one row with ``schema``."""
    return with_parsed_fields(lines_df, schema).select(*schema.names)
