"""Count exact duplicates of wide rows without grouping or shuffling the unique rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.bloom import with_might_contain
from tripmill.operators.lookup import BROADCAST_LIMIT_BYTES, unique_column_name
from tripmill.workspace import materialize


def with_duplicate_candidates(
    df: DataFrame,
    reference_df: DataFrame,
    output_col: str,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add a boolean ``output_col`` flagging rows that may be duplicated in ``reference_df``.

    Only 64-bit row hashes are counted, and the duplicate hashes populate a Bloom filter. False
    positives are possible, but false negatives are not.
    """
    hash_col = unique_column_name(df, "row_hash")
    row_hash = F.xxhash64(*reference_df.columns)
    hash_counts = reference_df.groupBy(row_hash.alias(hash_col)).count()
    duplicate_hashes = materialize(
        hash_counts.filter("count > 1").select(hash_col), "repeated"
    )
    hashed_df = df.withColumn(hash_col, row_hash)
    return with_might_contain(
        hashed_df, F.col(hash_col), duplicate_hashes, output_col, broadcast_limit
    ).drop(hash_col)


def deduplicate_with_counts(
    df: DataFrame,
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    may_repeat: str | None = None,
) -> DataFrame:
    """Deduplicate rows and add their occurrence count as ``copies``. Nulls compare as equal.

    Rows flagged by :func:`with_duplicate_candidates` are compared on all columns, so neither a hash
    collision nor a saturated Bloom filter affects the result. ``df`` is scanned three times and
    must be deterministic. If it already has the flag column, pass its name as ``may_repeat`` to
    save one scan; that column is dropped from the result.
    """
    if may_repeat is None:
        may_repeat = unique_column_name(df, "may_repeat")
        df = with_duplicate_candidates(df, df, may_repeat, broadcast_limit)
    hash_col = unique_column_name(df, "row_hash")
    data_cols = df.drop(may_repeat).columns
    candidates = df.filter(F.col(may_repeat)).withColumn(
        hash_col, F.xxhash64(*data_cols)
    )
    # Rebalancing bounds partition size even if every row is duplicated, and splits hot keys.
    deduped_df = (
        candidates.hint("rebalance", hash_col)
        .groupBy(*data_cols)
        .agg(F.count("*").alias("copies"))
    )
    unique_df = df.filter(~F.col(may_repeat)).select(*data_cols, F.lit(1))
    return materialize(deduped_df, "copies").union(unique_df)
