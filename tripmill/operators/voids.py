"""Find trips that may match a void record without shuffling the full dataset."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.bloom import with_might_contain
from tripmill.operators.lookup import BROADCAST_LIMIT_BYTES, fits_broadcast
from tripmill.schema import DROPOFF, PICKUP, ROUTE
from tripmill.workspace import materialize

# A void record matches its original trip on these columns and has the negated total.
VOID_MATCH_COLUMNS = ("vendor_id", PICKUP.time, DROPOFF.time, *ROUTE, "trip_distance")


def is_void() -> Column:
    """Return whether a record has a negative total. The result is never null."""
    return F.coalesce(F.col("total_amount") < 0, F.lit(False))


def void_match_keys() -> list[Column]:
    """Return the keys that match a void to its original trip under null-safe equality."""
    return [*map(F.col, VOID_MATCH_COLUMNS), F.abs("total_amount")]


def with_void_candidates(
    df: DataFrame, reference_df: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add ``may_pair``, which is false only if no void in ``reference_df`` matches the row's keys.

    The hashed void keys are broadcast, using a Bloom filter if they exceed ``broadcast_limit``.
    """
    key_hash = F.xxhash64(*void_match_keys())
    void_keys = materialize(
        reference_df.filter(is_void()).select(key_hash.alias("void_key")).distinct(),
        "voids",
    )
    if not fits_broadcast(void_keys, broadcast_limit):
        return with_might_contain(df, key_hash, void_keys, "may_pair", broadcast_limit)
    joined = df.join(F.broadcast(void_keys), key_hash == F.col("void_key"), "left")
    return joined.withColumn("may_pair", F.isnotnull("void_key")).drop("void_key")
