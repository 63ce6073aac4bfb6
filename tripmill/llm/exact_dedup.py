"""Exact deduplication that avoids shuffling heavily duplicated texts.

A Misra-Gries sketch identifies candidate heavy-hitter digests. An exact count verifies them and
selects the id to keep for each. The result is broadcast so that their duplicates are resolved
map-side, and only the remaining digests are shuffled. Uses only built-in Spark functions.

Texts are duplicates if they are identical after lowercasing A to Z, with null treated as empty.
The row with the largest id in each group is kept; null ids rank lowest.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.corpus import store
from tripmill.llm.expressions import ascii_lower
from tripmill.operators.lookup import unique_column_name

HEAVY_HITTER_FRACTION = 0.001

# Per-partition sketches are merged in this many groups, so that no single task receives them all.
SKETCH_GROUPS = 64

# With m counters, the sketch is guaranteed to report every item with frequency above 7 / m.
COUNTERS_PER_HEAVY_HITTER = 8


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the normalized text."""
    return F.unhex(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256))


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    digest = text_digest(F.col(text_col)).alias("digest")
    return store(docs.select(F.col(id_col).alias("doc_id"), digest), "digests")


def _find_duplicate_groups(digests: DataFrame) -> DataFrame:
    keep_id = F.max("doc_id").alias("keep_id")
    group_size = F.count("*").alias("group_size")
    return digests.groupBy("digest").agg(keep_id, group_size).filter("group_size > 1")


def find_heavy_hitters(
    digests: DataFrame, heavy_share: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Find the duplicate groups that account for at least ``heavy_share`` of all rows.

    Returns ``digest``, ``keep_id`` and ``group_size`` for at most ``1 / heavy_share`` groups, which
    bounds the broadcast size.

    ``approx_top_k`` is Spark's built-in Misra-Gries sketch, following Anderson et al. (2017). Each
    task keeps a fixed number of counters and decrements them all when none is free, so finding
    candidates does not shuffle the digests. A globally frequent digest is frequent in at least one
    group of partitions, so there are no false negatives. The number of candidates is at most
    ``SKETCH_GROUPS`` times the number of counters.
    """
    if not 0 < heavy_share <= 1:
        raise ValueError("heavy_share must be above 0 and at most 1.")
    num_counters = F.lit(math.ceil(COUNTERS_PER_HEAVY_HITTER / heavy_share))
    keyed = digests.withColumn("item", F.xxhash64("digest"))
    candidates = (
        keyed.withColumn("tasks", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("tasks")
        .agg(
            F.call_function(
                "approx_top_k", F.col("item"), num_counters, num_counters
            ).alias("sketch")
        )
        .select(F.explode("sketch.item").alias("item"))
    )
    verified = _find_duplicate_groups(
        keyed.join(F.broadcast(candidates), "item", "left_semi")
    )
    return store(
        verified.filter(F.col("group_size") >= heavy_share * digests.count()), "winners"
    )


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    heavy_share: float = HEAVY_HITTER_FRACTION,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` for every input row.

    Texts are hashed without truncation. Repeated rows are each reported and counted, and ``kept``
    is true for every row whose id equals ``keep_id``. Other columns are ignored, and an empty input
    yields no rows.
    """
    digests = _compute_digests(docs, id_col, text_col)
    heavy_hitters = F.broadcast(find_heavy_hitters(digests, heavy_share))
    infrequent = digests.join(heavy_hitters, "digest", "left_anti")
    infrequent = infrequent.join(
        store(_find_duplicate_groups(infrequent), "groups"), "digest", "left"
    )
    labeled = digests.join(heavy_hitters, "digest").unionByName(infrequent)
    keep_id = F.coalesce("keep_id", "doc_id")
    return labeled.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    heavy_share: float = HEAVY_HITTER_FRACTION,
) -> DataFrame:
    """Keep exactly one row per distinct text, preserving all input columns regardless of name.

    If several rows in a group have the largest id, an arbitrary one of them is kept.
    """
    digest_col, keep_id_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "keep_id", "place")
    )
    heavy_hitters = find_heavy_hitters(
        _compute_digests(docs, id_col, text_col), heavy_share
    )
    dedup_window = Window.partitionBy(digest_col).orderBy(F.desc(id_col))
    return (
        docs.withColumn(digest_col, text_digest(F.col(text_col)))
        .join(
            F.broadcast(
                heavy_hitters["digest", "keep_id"].toDF(digest_col, keep_id_col)
            ),
            digest_col,
            "left",
        )
        .filter(F.col(keep_id_col).isNull() | (F.col(keep_id_col) == F.col(id_col)))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .drop(digest_col, keep_id_col, rank_col)
    )
