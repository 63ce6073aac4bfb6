"""Executor-side operations on shingle sets: rarity ordering, signatures and exact overlap."""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tripmill.llm.text_arrays import (
    SPLIT_AT_WHITESPACE,
    expand_run_indices,
    ngram_hashes,
    sizes_to_offsets,
    tokenize,
    iter_text_blocks,
)

# Number of hash buckets in each frequency sketch (one for words, one for shingles).
SKETCH_CELLS = 1 << 20

SIGNATURE_SCHEMA = (
    "doc_id long, size long, digest binary, bitmap array<long>, prefix array<long>"
)
SET_SCHEMA = "doc_id long, shingles binary"
OVERLAP_SCHEMA = "left_id long, right_id long, overlap long, union_size long"


class Shingles(NamedTuple):
    """Flattened shingles of several texts. ``first_word`` holds their start indices in ``words``."""

    hashes: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    first_word: np.ndarray


def split_shingles(texts: pa.Array, width: int) -> Shingles:
    """Split texts into ``width``-word shingles. Shorter texts are zero-padded to one shingle."""
    words = tokenize(texts, SPLIT_AT_WHITESPACE)
    padded = np.insert(words.hashes, np.repeat(words.offsets[1:], width - 1), 0)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    text_idx, shingle_idx = expand_run_indices(counts)
    first_word = words.offsets[text_idx] + text_idx * (width - 1) + shingle_idx
    return Shingles(
        ngram_hashes(padded, width)[first_word],
        sizes_to_offsets(counts),
        padded,
        first_word,
    )


def _sorted_sets(values: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        ordered = np.sort(values[start:end])
        yield np.concatenate((ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]))


def _sketch_indices(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (SKETCH_CELLS - 1)


def count_cells(width: int, batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Return the word and shingle frequency sketches, concatenated in that order."""
    counts = np.zeros((2, SKETCH_CELLS), np.int64)
    for block in iter_text_blocks(batches):
        shingles = split_shingles(block["text"], width)
        np.add.at(counts[0], _sketch_indices(shingles.words), 1)
        np.add.at(counts[1], _sketch_indices(shingles.hashes), 1)
    return counts.ravel()


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    """Quantize sketch counts to log-scale frequency grades: 0-255 for words, 0-15 for shingles.

    Most shingles are rare and collide with many others, so a shingle bucket gets a non-zero grade
    only if its count is well above the median.
    """
    word_counts, shingle_counts = counts.reshape(2, SKETCH_CELLS)
    noise_floor = 1.5 * np.median(shingle_counts) + 8
    word_grades = np.minimum(4 * np.log2(1 + word_counts), 255)
    shingle_grades = np.minimum(
        np.ceil(np.log2(np.maximum(shingle_counts / noise_floor, 1))), 15
    )
    return np.array([word_grades, shingle_grades], np.uint8)


def _rarity_sort_keys(shingles: Shingles, width: int, grades: np.ndarray) -> np.ndarray:
    """Build keys that sort shingles by frequency grade, then mean word grade, then hash."""
    cum_grades = sizes_to_offsets(grades[0][_sketch_indices(shingles.words)])
    word_means = (
        cum_grades[shingles.first_word + width] - cum_grades[shingles.first_word]
    ) // width
    shingle_grades = grades[1][_sketch_indices(shingles.hashes)].astype(np.uint64)
    return (
        shingle_grades << 60 | word_means.view(np.uint64) << 52 | shingles.hashes >> 12
    )


def parity_bitmap(codes: np.ndarray) -> np.ndarray:
    """Build a bitmap in which each shingle toggles one bit.

    Its size is a power of two, with 2 to 4 bits per shingle and at least 64 bits in total.
    """
    n_bits = max(64, 2 << len(codes).bit_length())
    bit_counts = np.bincount(codes.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(bit_counts.astype(np.uint8) & 1).view(np.int64)


def sign(
    width: int,
    threshold: Fraction,
    grades: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each shingle set's signature: its size, digest, parity bitmap and prefix.

    The prefix holds the rarest shingles. Any near-duplicate must contain at least one of them.
    """
    int64_list = pa.list_(pa.int64())
    for block in iter_text_blocks(batches):
        shingles = split_shingles(block["text"], width)
        sets = list(
            _sorted_sets(
                _rarity_sort_keys(shingles, width, grades.value), shingles.offsets
            )
        )
        prefixes = [
            codes[: len(codes) - math.ceil(threshold * len(codes)) + 1]
            for codes in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "size": [len(codes) for codes in sets],
                "digest": [hashlib.sha256(codes).digest()[:16] for codes in sets],
                "bitmap": pa.array(map(parity_bitmap, sets), int64_list),
                "prefix": pa.array(
                    [prefix.view(np.int64) for prefix in prefixes], int64_list
                ),
            }
        )


def sort_shingles(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize each document's shingle set as the bytes of a sorted hash array."""
    for block in iter_text_blocks(batches):
        shingles = split_shingles(block["text"], width)
        sets = [
            hashes.tobytes()
            for hashes in _sorted_sets(shingles.hashes, shingles.offsets)
        ]
        yield pa.record_batch({"doc_id": block["doc_id"], "shingles": sets})


def intersect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the intersection and union sizes for each pair of non-empty sorted arrays."""
    for batch in batches:
        overlap, total = np.zeros((2, len(batch)), np.int64)
        for row, pair in enumerate(
            zip(batch["left_shingles"], batch["right_shingles"])
        ):
            left, right = (np.frombuffer(side.as_buffer(), np.uint64) for side in pair)
            candidates = right.take(right.searchsorted(left), mode="clip")
            overlap[row] = np.count_nonzero(candidates == left)
            total[row] = len(left) + len(right)
        ids = {name: batch[name] for name in ("left_id", "right_id")}
        yield pa.record_batch(
            {**ids, "overlap": overlap, "union_size": total - overlap}
        )
