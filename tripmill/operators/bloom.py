"""A DataFrame-backed Bloom filter for key sets that are too large to broadcast directly.

Each key sets a few bits in one 64-bit word, so a probe is one join and one comparison. The filter
never exceeds its size limit. Extra keys only raise the false positive rate: about 1 in 200 at
16 bits per key, and 1 in 30 at 8.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.operators.lookup import (
    BROADCAST_LIMIT_BYTES,
    ROW_BYTES,
    VALUE_BYTES,
    unique_column_name,
)
from tripmill.workspace import materialize

BITS_PER_KEY = 16
NUM_HASHES = 4

# Each filter row holds a block of words to amortize the per-row overhead.
BLOCK_WORDS = 64
BLOCK_BYTES = ROW_BYTES + (BLOCK_WORDS + 3) * VALUE_BYTES


def _locate_key(key: Column, blocks: int) -> tuple[Column, Column, Column]:
    """Return a key's block index, word index within the block, and bitmask within the word."""
    key_hash = F.xxhash64(key)
    one = F.lit(1).cast("long")
    word_hash, *bit_hashes = (
        F.shiftrightunsigned(key_hash, 6 * i) for i in range(NUM_HASHES + 1)
    )
    masks = (
        F.call_function("shiftleft", one, F.pmod(h, 64).cast("int")) for h in bit_hashes
    )
    block_idx = F.pmod(F.shiftrightunsigned(key_hash, 6 * (NUM_HASHES + 1)), blocks)
    return (
        block_idx,
        F.pmod(word_hash, BLOCK_WORDS).cast("int"),
        reduce(lambda a, b: a.bitwiseOR(b), masks),
    )


def build_bloom_filter(keys_df: DataFrame, blocks: int) -> DataFrame:
    """Build a filter from single-column ``keys_df``: ``block`` and ``words`` per non-empty block."""
    positions = keys_df.toDF("key").select(*_locate_key(F.col("key"), blocks))
    by_word = positions.toDF("block", "word", "bits").groupBy("block", "word")
    by_block = by_word.agg(F.bit_or("bits").alias("bits")).groupBy("block")
    sparse_df = by_block.agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("set")
    )
    word_indices = F.sequence(F.lit(0), F.lit(BLOCK_WORDS - 1))
    dense_words = F.transform(
        word_indices, lambda idx: F.zeroifnull(F.try_element_at("set", idx))
    )
    return materialize(
        sparse_df.select("block", dense_words.alias("words")), "bloom-filter"
    )


def with_might_contain(
    df: DataFrame,
    key: Column,
    keys_df: DataFrame,
    output_col: str,
    max_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Add a boolean ``output_col`` that is false only if ``key`` is definitely not in ``keys_df``.

    ``keys_df`` should be materialized, and its column must have the same type as ``key``. At most
    ``max_bytes`` are broadcast, and ``df`` is not shuffled.
    """
    blocks = min(
        max_bytes // BLOCK_BYTES,
        math.ceil(keys_df.count() * BITS_PER_KEY / 64 / BLOCK_WORDS),
    )
    if not blocks:
        return df.withColumn(output_col, F.lit(not keys_df.isEmpty()))
    block_col = unique_column_name(df, "block")
    words_col = unique_column_name(df, "words")
    block_idx, word_idx, mask = _locate_key(key, blocks)
    bloom_df = F.broadcast(
        build_bloom_filter(keys_df, blocks).toDF(block_col, words_col)
    )
    all_bits_set = F.get(words_col, word_idx).bitwiseAND(mask).eqNullSafe(mask)
    joined_df = df.join(bloom_df, block_idx == F.col(block_col), "left")
    return joined_df.withColumn(output_col, all_bits_set).drop(block_col, words_col)
