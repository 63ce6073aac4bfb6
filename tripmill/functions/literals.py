"""Helpers for converting small Python values to Spark literals and DataFrames."""

import json
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def nested_literal(value: object, data_type: str) -> Column:
    """Convert a nested list or dictionary to a single literal of ``data_type``.

    Spark constant-folds the JSON into one literal that is not inlined in the generated code, so
    a loop that changes only the value does not recompile its query.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_names_df(
    spark: SparkSession, column: str, names: Iterable[str]
) -> DataFrame:
    """Create a DataFrame with one string column, such as the file names in a folder."""
    return spark.createDataFrame(pa.table({column: pa.array(list(names), pa.string())}))
