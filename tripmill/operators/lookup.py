"""Left joins from large, skewed DataFrames to lookup tables, and broadcast size checks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from tripmill.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
NUM_SALTS = 32

# Per-row and per-value overhead of a broadcast hash table, excluding the payload.
ROW_BYTES = 48
VALUE_BYTES = 8

# Sizes are cached by plan and input files, so a lookup shared by many reports is measured once.
MAX_CACHED_SIZES = 256
_size_cache: dict[tuple, int] = {}


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's estimate of the compressed size, based on file sizes, without running a job.

    Plans of unknown size get a very large estimate, so they are never treated as small.
    """
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        payload_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            (_value_bytes(value[f.name], f.dataType) for f in data_type), F.lit(0)
        )
    elif isinstance(data_type, ArrayType):
        sizes = F.transform(
            value, lambda item: _value_bytes(item, data_type.elementType)
        )
        payload_bytes = F.aggregate(
            sizes, F.lit(0).cast("long"), lambda acc, size: acc + size
        )
    elif isinstance(data_type, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(data_type.keyType))
        payload_bytes = key_bytes + _value_bytes(
            F.map_values(value), ArrayType(data_type.valueType)
        )
    else:
        return F.lit(VALUE_BYTES)
    return F.coalesce(payload_bytes, F.lit(0)).cast("long") + VALUE_BYTES


def measure_broadcast_bytes(df: DataFrame) -> int:
    """Measure the in-memory size of ``df`` as a broadcast table, using a single aggregation."""
    cache_key = (
        df.semanticHash(),
        estimate_size_bytes(df),
        hash(tuple(df.inputFiles())),
    )
    size = _size_cache.get(cache_key)
    if size is None:
        row_bytes = _value_bytes(F.struct("*"), df.schema) + ROW_BYTES
        size = df.agg(F.sum(row_bytes)).first()[0] or 0
        if len(_size_cache) >= MAX_CACHED_SIZES:
            _size_cache.clear()
        _size_cache[cache_key] = size
    return size


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether ``df`` fits within ``max_bytes``, both on disk and in memory.

    File size alone is unreliable, because Parquet can compress repetitive strings a hundredfold.
    """
    return (
        estimate_size_bytes(df) <= max_bytes
        and measure_broadcast_bytes(df) <= max_bytes
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with any column of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while name.lower() in existing_cols:
        name = f"_{name}"
    return name


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``; null and unmatched join keys get null lookup columns.

    A lookup of at most ``broadcast_limit`` bytes is broadcast, and ``df`` is not shuffled. A larger
    one is replicated per salt for a salted sort-merge join, which spreads even a single hot key
    over ``NUM_SALTS`` partitions that adaptive query execution can split further. The salt comes
    from the input partition id: unlike a row hash it separates exact duplicates, and unlike a
    random number it is deterministic across task retries.
    """
    if estimate_size_bytes(lookup_df) > broadcast_limit:
        # Size estimates are only accurate for file scans, and needlessly shuffling df is expensive.
        lookup_df = materialize(lookup_df, "lookup")
    if fits_broadcast(lookup_df, broadcast_limit):
        return df.join(F.broadcast(lookup_df), list(join_keys), "left")
    salt_col = unique_column_name(df, "_salt")
    salted_df = df.withColumn(salt_col, F.spark_partition_id() % NUM_SALTS)
    salted_lookup = lookup_df.withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    # Without the hint, Spark would auto-broadcast small files regardless of their in-memory size.
    return salted_df.join(
        salted_lookup.hint("merge"), [*join_keys, salt_col], "left"
    ).drop(salt_col)
