"""Shared helpers for materializing intermediate results, and deduplicating and filtering by ID.

Operators work on small tables of IDs and hashes and read the text as late as possible. Those that
compare documents identify them by an integer ID. Rows with a null ID are omitted from their reports
and pass through their filters. Rows that share an ID are treated as one document.
"""

import threading
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.operators.lookup import fits_broadcast, unique_column_name
from tripmill.workspace import materialize

STEP_SETTINGS = {
    # A step's shuffle files are no longer needed once its output is materialized.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # With only a row limit, a batch of long texts can exhaust a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_settings_lock = threading.Lock()
_active_step_counts: Counter[SparkSession] = Counter()
_original_settings: dict[SparkSession, dict[str, str]] = {}


@contextmanager
def _apply_step_settings(spark: SparkSession) -> Iterator[None]:
    """Apply ``STEP_SETTINGS`` until all concurrent steps in the session have finished."""

    def set_conf(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            spark.conf.set(name, value)

    with _settings_lock:
        if not _active_step_counts[spark]:
            _original_settings[spark] = {
                name: spark.conf.get(name) for name in STEP_SETTINGS
            }
            set_conf(STEP_SETTINGS)
        _active_step_counts[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _active_step_counts[spark] -= 1
            if not _active_step_counts[spark]:
                del _active_step_counts[spark]
                set_conf(_original_settings.pop(spark))


def store(rows: DataFrame, step_name: str) -> DataFrame:
    """Materialize ``rows`` to shared storage so they survive executor loss, and read them back.

    Materialize an aggregate before joining it back to its source rows. Spark cannot split a skewed
    join key when the other side is aggregated in the same stage.
    """
    with _apply_step_settings(rows.sparkSession):
        return materialize(rows, step_name)


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized table is small enough, else a sort-merge join."""
    return F.broadcast(stored) if fits_broadcast(stored) else stored.hint("merge")


def _join_ids(rows: DataFrame, ids: DataFrame, id_col: str, how: str) -> DataFrame:
    join_key = unique_column_name(rows, "listed_id")
    distinct_ids_df = store(ids.toDF(join_key).distinct(), "ids")
    return rows.join(
        broadcast_if_small(distinct_ids_df), F.col(id_col) == F.col(join_key), how
    )


def filter_by_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return the rows whose ID is in the single-column DataFrame ``ids``."""
    return _join_ids(rows, ids, id_col, "left_semi")


def exclude_ids(rows: DataFrame, ids: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return the rows whose ID is null or not in the single-column DataFrame ``ids``."""
    return _join_ids(rows, ids, id_col, "left_anti")


def deduplicate_by_id(rows: DataFrame, id_col: str) -> DataFrame:
    """Drop rows with a null ID and keep the maximum row per ID, comparing columns in order.

    Only the IDs are shuffled to detect duplicates.
    """
    rows = rows.filter(F.col(id_col).isNotNull())
    duplicate_ids_df = rows.groupBy(id_col).count().filter("count > 1").select(id_col)
    if duplicate_ids_df.isEmpty():
        return rows
    max_row = F.max(F.struct(*rows.columns)).alias("row")
    deduped_df = (
        filter_by_ids(rows, duplicate_ids_df, id_col)
        .groupBy(id_col)
        .agg(max_row)
        .select("row.*")
    )
    return exclude_ids(rows, duplicate_ids_df, id_col).unionByName(
        store(deduped_df, "merged-rows")
    )


def texts_by_id(docs_df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Return ``doc_id`` and ``text`` deduplicated by ID, with null text as an empty string."""
    texts_df = docs_df.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    return deduplicate_by_id(texts_df, "doc_id")
