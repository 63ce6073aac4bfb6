"""Find the passages that training documents share with benchmark items, using winnowing.

In each window of ``window`` words, the k-gram with the minimum hash is selected as a fingerprint.
Identical windows select the same k-gram, so every shared window has a fingerprint on both sides.
Joining on fingerprints yields candidate hits, which are verified by extending them word by word.

Executors fingerprint the benchmark and materialize the result. If its estimated size is small
enough, it is broadcast for a map-side join with the corpus. Otherwise a shuffle join is used, in
which each fingerprint row includes its surrounding words.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripmill.llm.corpus import store, texts_by_id, exclude_ids
from tripmill.llm.text_arrays import (
    SPLIT_AT_PUNCTUATION,
    TokenizedTexts,
    bounded_slices,
    expand_run_indices,
    ngram_hashes,
    sizes_to_offsets,
    tokenize,
    iter_text_blocks,
    sliding_window_argmin,
)
from tripmill.operators.bloom import with_might_contain

WINDOW_WORDS = 10
GRAM_WORDS = 5
BENCHMARK_BLOCK_BYTES = 32 << 20

# Per-item overhead in the index, excluding the item's id, words and fingerprints.
ITEM_BYTES = 32

HITS_PER_BATCH = 1 << 19
ITEM_SCHEMA = "item_id string, run long, words array<long>, hashes array<long>, places array<long>"
CONTEXT_SCHEMA = "run long, hash long, before array<long>, after array<long>"
SCAN_SCHEMA = "doc_id long, n_words long, spans array<struct<start long, end long, item_id string>>"


class ItemIndex(NamedTuple):
    """Benchmark item index. ``fingerprints`` maps run length to sorted hashes and positions."""

    ids: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray
    fingerprints: dict[int, tuple[np.ndarray, np.ndarray]]


def winnow(words: TokenizedTexts, run_length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return fingerprint hashes and positions, at least one per window of ``run_length`` words."""
    ngram_size = min(GRAM_WORDS, run_length)
    hashes = ngram_hashes(words.hashes, ngram_size)
    argmins = sliding_window_argmin(hashes, run_length - ngram_size + 1)
    text_end = np.repeat(words.offsets[1:], words.counts)[: len(argmins)]
    argmins = argmins[np.arange(len(argmins)) + run_length <= text_end]
    positions = argmins[np.diff(argmins, prepend=-1) > 0]
    return hashes[positions], positions


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def _winnow_items(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's run length, word hashes, and fingerprint hashes and positions."""
    for block in iter_text_blocks(batches):
        words = tokenize(block["text"], SPLIT_AT_PUNCTUATION)
        runs = np.minimum(words.counts, window)
        for run_length in np.unique(runs[runs > 0]).tolist():
            mask = runs == run_length
            items = TokenizedTexts(
                words.hashes[np.repeat(mask, words.counts)],
                sizes_to_offsets(words.counts[mask]),
            )
            hashes, positions = winnow(items, run_length)
            list_offsets = np.searchsorted(positions, items.offsets)
            yield pa.record_batch(
                {
                    "item_id": block["item_id"].filter(mask),
                    "run": runs[mask],
                    "words": _to_list_array(*items),
                    "hashes": _to_list_array(hashes, list_offsets),
                    "places": _to_list_array(
                        positions - items.offsets[items.text_of(positions)],
                        list_offsets,
                    ),
                }
            )


def _unpack_items(
    items: pa.RecordBatch,
) -> tuple[TokenizedTexts, np.ndarray, np.ndarray, np.ndarray]:
    """Return the items' words, plus the run length, hash and position of each fingerprint."""
    values, hashes, local_positions = (
        items[c].flatten().to_numpy() for c in ("words", "hashes", "places")
    )
    words = TokenizedTexts(
        values.view(np.uint64),
        sizes_to_offsets(items["words"].value_lengths().to_numpy()),
    )
    item_idx, _ = expand_run_indices(items["places"].value_lengths().to_numpy())
    positions = words.offsets[item_idx] + local_positions
    return words, items["run"].to_numpy()[item_idx], hashes.view(np.uint64), positions


def _estimate_index_bytes(items: DataFrame) -> int:
    num_longs = F.size("words").cast("long") + F.size("hashes") + F.size("places")
    return (
        items.agg(
            F.sum(F.octet_length("item_id") + 8 * num_longs + ITEM_BYTES)
        ).first()[0]
        or 0
    )


def _build_item_index(table: pa.Table) -> ItemIndex:
    items = pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )
    words, runs, hashes, positions = _unpack_items(items)
    fingerprints = {}
    for run_length in np.unique(runs).tolist():
        indices = np.flatnonzero(runs == run_length)
        indices = indices[np.argsort(hashes[indices])]
        fingerprints[run_length] = hashes[indices], positions[indices]
    return ItemIndex(items["item_id"], *words, fingerprints)


def _extend_hits(
    docs: TokenizedTexts,
    items: TokenizedTexts,
    doc_pos: np.ndarray,
    item_pos: np.ndarray,
    run_length: int,
) -> np.ndarray:
    """Return (item, start, end) rows for hits that extend to at least ``run_length`` words.

    Extension stops after ``run_length`` words in each direction, because any matching run beyond
    that produces its own hit.
    """

    def match_length(
        start_offset: int, direction: int, max_length: np.ndarray
    ) -> np.ndarray:
        length = np.zeros(len(max_length), np.int64)
        active = np.arange(len(max_length))
        for step in range(run_length):
            shift = start_offset + direction * step
            active = active[max_length[active] > step]
            active = active[
                docs.hashes[doc_pos[active] + shift]
                == items.hashes[item_pos[active] + shift]
            ]
            length[active] += 1
        return length

    doc_idx = docs.text_of(doc_pos)
    item_idx = items.text_of(item_pos)
    max_before = np.minimum(
        doc_pos - docs.offsets[doc_idx], item_pos - items.offsets[item_idx]
    )
    max_after = np.minimum(
        docs.offsets[doc_idx + 1] - doc_pos, items.offsets[item_idx + 1] - item_pos
    )
    start = doc_pos - match_length(-1, -1, max_before)
    end = doc_pos + match_length(0, 1, max_after)
    return np.column_stack((item_idx, start, end))[end - start >= run_length]


def _merge_overlaps(spans: np.ndarray) -> np.ndarray:
    """Merge the overlapping spans of each item."""
    if not len(spans):
        return spans
    item_idx, start, end = spans[np.lexsort((spans[:, 1], spans[:, 0]))].T
    item_offset = item_idx * end.max()
    max_end = np.maximum.accumulate(item_offset + end)
    group_starts = np.flatnonzero(
        np.append(True, (item_offset + start)[1:] >= max_end[:-1])
    )
    return np.column_stack(
        (
            item_idx[group_starts],
            start[group_starts],
            np.maximum.reduceat(end, group_starts),
        )
    )


def _find_matching_spans(words: TokenizedTexts, index: ItemIndex) -> np.ndarray:
    """Return (item, start, end) rows for all matches in a block of texts, sorted by start."""
    item_words = TokenizedTexts(index.hashes, index.offsets)
    spans = np.empty((0, 3), np.int64)
    for run_length, (item_hashes, item_positions) in index.fingerprints.items():
        hashes, positions = winnow(words, run_length)
        first_match = np.searchsorted(item_hashes, hashes)
        has_match = item_hashes.take(first_match, mode="clip") == hashes
        first_match = first_match[has_match]
        positions = positions[has_match]
        match_counts = (
            np.searchsorted(item_hashes, hashes[has_match], "right") - first_match
        )
        for batch_slice in bounded_slices(match_counts, HITS_PER_BATCH):
            hit_idx, match_offset = expand_run_indices(match_counts[batch_slice])
            item_pos = item_positions[first_match[batch_slice][hit_idx] + match_offset]
            extended = _extend_hits(
                words, item_words, positions[batch_slice][hit_idx], item_pos, run_length
            )
            spans = _merge_overlaps(np.concatenate((spans, extended)))
    return spans[np.argsort(spans[:, 1])]


def _scan(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = ItemIndex(*shared.value)
    for block in iter_text_blocks(batches):
        words = tokenize(block["text"], SPLIT_AT_PUNCTUATION)
        item_idx, start, end = _find_matching_spans(words, index).T
        text_start = words.offsets[words.text_of(start)]
        spans = pa.StructArray.from_arrays(
            [start - text_start, end - text_start, index.ids.take(item_idx)],
            ["start", "end", "item_id"],
        )
        spans_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(start, words.offsets), spans
        )
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "n_words": words.counts, "spans": spans_by_doc}
        )


def _join_by_broadcast(texts: DataFrame, items: DataFrame) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        tuple(_build_item_index(items.toArrow()))
    )
    passages = store(
        texts.mapInArrow(partial(_scan, broadcast_index), SCAN_SCHEMA), "passages"
    )
    broadcast_index.destroy()
    return passages


def _build_context_columns(
    words: TokenizedTexts, runs: np.ndarray, hashes: np.ndarray, positions: np.ndarray
) -> dict:
    """Build fingerprint columns with up to one run of context per side, nearest word first."""

    def context_words(
        start_offset: int, direction: int, max_length: np.ndarray
    ) -> pa.Array:
        sizes = np.minimum(max_length, runs)
        row, step = expand_run_indices(sizes)
        return _to_list_array(
            words.hashes[positions[row] + start_offset + direction * step],
            sizes_to_offsets(sizes),
        )

    text_idx = words.text_of(positions)
    before = context_words(-1, -1, positions - words.offsets[text_idx])
    after = context_words(0, 1, words.offsets[text_idx + 1] - positions)
    return {
        "run": runs,
        "hash": hashes.view(np.int64),
        "before": before,
        "after": after,
    }


def _extract_item_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for items in batches:
        words, runs, hashes, positions = _unpack_items(items)
        id_columns = {
            name: items[name].take(words.text_of(positions))
            for name in ("item", "item_id")
        }
        yield pa.record_batch(
            id_columns | _build_context_columns(words, runs, hashes, positions)
        )


def _extract_doc_contexts(
    runs: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        words = tokenize(block["text"], SPLIT_AT_PUNCTUATION)
        for run_length in runs:
            hashes, positions = winnow(words, run_length)
            text_idx = words.text_of(positions)
            locations = {
                "doc_id": block["doc_id"].take(text_idx),
                "place": positions - words.offsets[text_idx],
            }
            contexts = _build_context_columns(
                words, np.full(len(hashes), run_length), hashes, positions
            )
            yield pa.record_batch(locations | contexts)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        counts = tokenize(block["text"], SPLIT_AT_PUNCTUATION).counts
        yield pa.record_batch({"doc_id": block["doc_id"], "n_words": counts})


def _join_and_extend_hits(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Return the document, item, start and end of each hit that extends to a full run.

    A Bloom filter drops most unmatched fingerprints before the shuffle, with no false negatives.
    """

    def match_length(side: str) -> Column:
        is_equal = F.zip_with(side, f"item_{side}", lambda a, b: a.eqNullSafe(b))
        return F.array_position(F.array_append(is_equal, False), False) - 1

    runs = [row.run for row in items.select("run").distinct().collect()]
    item_contexts = items.mapInArrow(
        _extract_item_contexts, f"item long, item_id string, {CONTEXT_SCHEMA}"
    )
    item_contexts = item_contexts.withColumnsRenamed(
        {"before": "item_before", "after": "item_after"}
    )
    schema = f"doc_id long, place long, {CONTEXT_SCHEMA}"
    doc_contexts = texts.mapInArrow(partial(_extract_doc_contexts, runs), schema)
    hashes = items.select(F.explode("hashes"))
    start = F.col("place") - match_length("before")
    end = F.col("place") + match_length("after")
    return (
        with_might_contain(doc_contexts, F.col("hash"), hashes, "possible")
        .filter("possible")
        .join(item_contexts.hint("merge"), ["run", "hash"])
        .filter(end - start >= F.col("run"))
        .select("doc_id", "item", "item_id", start.alias("start"), end.alias("end"))
    )


def _join_by_shuffle(texts: DataFrame, items: DataFrame) -> DataFrame:
    span_window = Window.partitionBy("doc_id", "item").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        _join_and_extend_hits(texts, items)
        .withColumn("begins", F.col("start") >= prev_max_end)
        .withColumn("passage", F.count_if("begins").over(span_window))
        .groupBy("doc_id", "item", "item_id", "passage")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "item_id")).alias("spans"))
    )
    word_counts = texts.mapInArrow(_count_words, "doc_id long, n_words long")
    passages = word_counts.join(spans, "doc_id", "left").withColumn(
        "spans", F.coalesce("spans", F.array())
    )
    return store(passages, "passages")


def _count_covered_words(sorted_spans: Column) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc.reach, span.end)
        covered_words = acc.words + max_end - F.greatest(acc.reach, span.start)
        return F.struct(covered_words.alias("words"), max_end.alias("reach"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        sorted_spans, F.struct(zero.alias("words"), zero.alias("reach")), add_span
    ).words


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find the passages that each document shares with the benchmark.

    Returns one row per document with ``doc_id``, ``n_words``, the matching ``spans``, and
    ``n_hit``, the number of words those spans cover.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Words are sequences of digits, letters
    and non-ASCII characters, with A to Z lowercased, and are compared by 64-bit hash. A passage
    matches if it equals ``window`` consecutive words of an item, or all the words of a shorter
    item. Each span has zero-based word offsets ``start`` and ``end`` (exclusive), and the
    ``item_id`` as a string.

    Texts are never truncated. Null and empty texts match nothing, on either side. Items with
    duplicate ids are all searched, and a null ``item_id`` is treated as an empty string. Documents
    with a null id are skipped, and for duplicate document ids the maximum text is used. Other
    columns are ignored. An empty benchmark yields no matches, and an empty corpus yields no rows.

    The benchmark is broadcast if its index fits in ``block_bytes``. The join strategy does not
    affect the result.
    """
    if window < 1:
        raise ValueError("window must be at least one word.")
    texts = texts_by_id(docs, id_col, text_col)
    items = benchmark.select(F.col("item_id").cast("string"), "text").fillna("")
    items = items.mapInArrow(partial(_winnow_items, window), ITEM_SCHEMA)
    items = store(
        items.withColumn("item", F.monotonically_increasing_id()), "fingerprints"
    )
    join_fn = (
        _join_by_broadcast
        if _estimate_index_bytes(items) <= block_bytes
        else _join_by_shuffle
    )
    passages = join_fn(texts, items).withColumn("spans", F.array_sort("spans"))
    return passages.withColumn("n_hit", _count_covered_words(F.col("spans")))


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Remove the documents that share any passage with the benchmark; other rows are unchanged."""
    passages = find_benchmark_passages(docs, benchmark, id_col, text_col, window)
    return exclude_ids(docs, passages.filter("n_hit > 0").select("doc_id"), id_col)
