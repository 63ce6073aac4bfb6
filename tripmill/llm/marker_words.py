"""Learn a decision list of words that strongly predict a label, such as insults for toxic text.

A few marker words can disqualify a long text whose overall statistics look clean, so they are
matched individually. They are learnt from labelled examples in any language. Words are split on
ASCII punctuation and whitespace, with A to Z lower-cased, and compared by 64-bit hashes.
"""

import heapq
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmill.llm.corpus import store, exclude_ids
from tripmill.llm.text_arrays import (
    SPLIT_AT_PUNCTUATION,
    tokenize,
    iter_text_blocks,
    get_text_buffers,
)
from tripmill.llm.text_classifier import MAX_EXAMPLES, sample_labelled_docs

# Minimum number and fraction of positives among the examples that contain a marker.
MIN_SUPPORT = 5
MIN_PRECISION = 0.9

# Minimum ratio of a marker's rate in positive examples to its rate in negative ones. Precision
# alone is not enough when most examples are positive.
MIN_LIFT = 10

# Candidate words per pass, each collected as one bit per example. The rest go in later passes.
WORDS_PER_BATCH = 4096

# Labels are rounded to multiples of this so that their sums are exact in any order.
LABEL_STEP = 2.0**-20

COUNT_BLOCK_BYTES = 2 << 20


def _find_occurrences(
    texts: pa.Array, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and the index into ``hashes`` for every matching word occurrence."""
    words = tokenize(texts, SPLIT_AT_PUNCTUATION)
    hash_idx = (
        pc.index_in(words.hashes.view(np.int64), pa.array(hashes))
        .fill_null(-1)
        .to_numpy()
    )
    match_idx = np.flatnonzero(hash_idx >= 0)
    return words.text_of(match_idx), hash_idx[match_idx]


class MarkerWords(NamedTuple):
    hashes: np.ndarray
    precisions: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the highest marker precision in each non-null text, or 0 if no marker matches."""
        scores = np.zeros(len(texts))
        if len(self.hashes):
            text_idx, marker_idx = _find_occurrences(texts, self.hashes)
            np.maximum.at(scores, text_idx, self.precisions[marker_idx])
        return scores


NO_MARKERS = MarkerWords(np.zeros(0, np.int64), np.zeros(0))


def _count_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the positive and negative examples that contain each word, per block."""
    for block in iter_text_blocks(batches, COUNT_BLOCK_BYTES):
        words = tokenize(block["text"], SPLIT_AT_PUNCTUATION)
        unique_hashes, word_idx = np.unique(
            words.hashes.view(np.int64), return_inverse=True
        )
        pairs = np.sort(
            word_idx * len(block) + np.repeat(np.arange(len(block)), words.counts)
        )
        word_idx, text_idx = np.divmod(
            pairs[np.diff(pairs, prepend=-1) != 0], len(block)
        )
        labels = block["label"].to_numpy()[text_idx]
        counts = [
            np.bincount(word_idx, weights).astype(np.float64)
            for weights in (labels, 1 - labels)
        ]
        yield pa.record_batch(
            [unique_hashes, *counts], ["word", "positive", "negative"]
        )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Concatenate texts that share an id; return each distinct ``text`` with its mean ``label``."""
    combined_text = F.array_join(F.array_sort(F.collect_set("text")), " ")
    mean_label = F.round(F.avg("label") / LABEL_STEP) * LABEL_STEP
    by_id = sample.groupBy("doc_id", "label").agg(combined_text.alias("text"))
    return by_id.groupBy("text").agg(mean_label.alias("label"))


def _word_counts(examples: DataFrame) -> DataFrame:
    return (
        examples.mapInArrow(
            _count_examples, "word long, positive double, negative double"
        )
        .groupBy("word")
        .agg(F.sum("positive").alias("positive"), F.sum("negative").alias("negative"))
    )


def _find_candidates(
    examples: DataFrame, total_positive: float, total_negative: float
) -> DataFrame:
    """Return all words that qualify as markers. ``gain`` is the ``support`` not yet covered."""
    positive = F.col("positive")
    negative = F.col("negative")
    return (
        _word_counts(examples)
        .filter(
            (positive >= MIN_SUPPORT)
            & (positive >= MIN_PRECISION * (positive + negative))
        )
        .filter(positive * total_negative >= MIN_LIFT * negative * total_positive)
        .select("word", positive / (positive + negative + 1), positive, positive)
        .toDF("word", "precision", "support", "gain")
    )


def _build_marker_bitmaps(
    hashes: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        text_idx, marker_idx = _find_occurrences(block["text"], hashes)
        matched_text_idx, row_idx = np.unique(text_idx, return_inverse=True)
        bits = np.zeros((len(matched_text_idx), (len(hashes) + 7) // 8), np.uint8)
        np.bitwise_or.at(
            bits, (row_idx, marker_idx // 8), (1 << marker_idx % 8).astype(np.uint8)
        )
        bitmaps = pa.array(map(bytes, bits), pa.binary())
        yield block.drop_columns("text").take(matched_text_idx).append_column(
            "bits", bitmaps
        )


def _filter_unmatched(
    markers: MarkerWords, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, COUNT_BLOCK_BYTES):
        yield block.filter(markers.scores(block["text"]) == 0)


def _to_marker_words(candidates: list[Row]) -> MarkerWords:
    hashes = np.array([row.word for row in candidates], np.int64)
    return MarkerWords(hashes, np.array([row.precision for row in candidates]))


def _select_greedy_cover(
    examples: DataFrame, candidates: list[Row]
) -> tuple[list[Row], list[Row]]:
    """Run greedy set cover, repeatedly selecting the word that covers the most new positives.

    Near-duplicates of a positive text add support to all its words, but only one word is needed.
    Returns the selected words and those rejected for low precision on the uncovered examples. A
    pass ends when the first word beyond ``WORDS_PER_BATCH`` reaches the top of the heap, so the
    batch size does not affect the selection.
    """
    build_bitmaps = partial(
        _build_marker_bitmaps, _to_marker_words(candidates[:WORDS_PER_BATCH]).hashes
    )
    matched = examples.mapInArrow(build_bitmaps, "label double, bits binary").toArrow()
    bits = get_text_buffers(matched["bits"].combine_chunks())[0].reshape(
        len(matched), -1
    )
    labels = matched["label"].to_numpy()
    selected = []
    rejected = []
    uncovered = np.ones(len(labels), bool)
    # Gains never increase, so recompute a word's gain only when it reaches the top of the heap.
    heap = sorted(
        (-row.gain, -row.support, row.word, idx) for idx, row in enumerate(candidates)
    )
    while heap and heap[0][-1] < WORDS_PER_BATCH:
        priority, *tiebreakers, idx = heapq.heappop(heap)
        new_matches = uncovered & (bits[:, idx // 8] & (1 << idx % 8) != 0)
        gain = labels[new_matches].sum()
        if 0 < gain < -priority:
            heapq.heappush(heap, (-gain, *tiebreakers, idx))
        elif gain and gain >= MIN_PRECISION * new_matches.sum():
            selected.append(candidates[idx])
            uncovered &= ~new_matches
        elif gain:
            rejected.append(candidates[idx])
    return selected, rejected


def _select_markers(examples: DataFrame, candidates: DataFrame) -> Iterator[Row]:
    """Select markers from the top candidates in batches, updating gains until none is positive."""
    sort_keys = F.desc("gain"), F.desc("support"), "word"
    while top_candidates := candidates.orderBy(*sort_keys).take(WORDS_PER_BATCH + 1):
        selected, rejected = _select_greedy_cover(examples, top_candidates)
        yield from selected
        if len(top_candidates) <= WORDS_PER_BATCH:
            return
        uncovered = examples.mapInArrow(
            partial(_filter_unmatched, _to_marker_words(selected)), examples.schema
        )
        examples = store(uncovered, "examples")
        gains = _word_counts(examples).select("word", F.col("positive").alias("gain"))
        processed = pa.table({"word": _to_marker_words(selected + rejected).hashes})
        remaining = exclude_ids(
            candidates, examples.sparkSession.createDataFrame(processed), "word"
        )
        candidates = store(
            remaining.drop("gain").join(gains.filter("gain > 0"), "word"), "candidates"
        )


def train_marker_words(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> MarkerWords:
    """Learn the markers for label 1 from the full texts of at most ``max_examples`` labelled ids.

    Examples are sampled by :func:`sample_labelled_docs`. Rows that share an id are merged into one
    example, as are duplicate texts, using their mean label. There is no limit on the number of
    qualifying words considered, and ties in support are broken by hash. Returns no markers unless
    both classes have examples.
    """
    sample = sample_labelled_docs(
        docs, labels, label_col, id_col, text_col, max_examples
    )
    examples = store(_deduplicate_examples(sample), "examples")
    total_positive, total_negative = examples.agg(
        F.sum("label"), F.sum(1 - F.col("label"))
    ).first()
    if not total_positive or not total_negative:
        return NO_MARKERS
    candidates = store(
        _find_candidates(examples, total_positive, total_negative), "candidates"
    )
    return _to_marker_words(list(_select_markers(examples, candidates)))
