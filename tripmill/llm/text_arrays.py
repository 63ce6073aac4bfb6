"""Executor-side NumPy helpers for text buffers, word and n-gram hashes, and sliding window minima.

Tasks process texts in small blocks, so memory usage scales with the longest text rather than the
partition size. Hashes are 64-bit and deterministic across machines.
"""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
SPACE = ord(" ")

# Constants from the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)


def _build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps each separator to a space."""
    from_chars = string.ascii_uppercase + separators
    to_chars = string.ascii_lowercase + " " * len(separators)
    return bytes.maketrans(from_chars.encode(), to_chars.encode())


SPLIT_AT_WHITESPACE = _build_translation_table(string.whitespace)
SPLIT_AT_PUNCTUATION = _build_translation_table(
    "".join(c for c in map(chr, range(128)) if not c.isalnum())
)


class TokenizedTexts(NamedTuple):
    """Flattened word hashes of several texts, with the offset of each text's first word."""

    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive runs, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def expand_run_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run sizes into each element's run index and its index within that run."""
    run_idx = np.repeat(np.arange(len(sizes)), sizes)
    return run_idx, np.arange(len(run_idx)) - sizes_to_offsets(sizes)[run_idx]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into slices of total size at most ``limit``. Larger items get their own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into blocks with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch[row_slice]


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null texts, and their offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes each input bit into all 64 bits."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIER_1
    values ^= values >> 27
    values *= MIX_MULTIPLIER_2
    values ^= values >> 31
    return values


def tokenize(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    """Split non-null texts into words using a ``SPLIT_AT_*`` table and hash each word."""
    data, offsets = get_text_buffers(texts)
    normalized = data.tobytes().translate(translation_table) + bytes(8)
    in_word = np.frombuffer(normalized, np.uint8, len(data)) != SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    lengths = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts

    # Read each word in 8-byte chunks. The shift discards any bytes past the end of the word.
    word_idx, chunk_idx = expand_run_indices((lengths + 7) >> 3)
    remaining = lengths[word_idx] - 8 * chunk_idx
    chunks = np.ndarray(len(data), "<u8", normalized, strides=1)[
        starts[word_idx] + 8 * chunk_idx
    ]
    chunks <<= (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
    hashes = np.zeros(len(starts), np.uint64)
    np.add.at(
        hashes, word_idx, mix64(chunks + remaining.view(np.uint64) * GOLDEN_RATIO_64)
    )
    return TokenizedTexts(hashes, np.searchsorted(starts, offsets))


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a window from size 1 to ``width``, at most doubling each time."""
    window_size = 1
    while window_size < width:
        step = min(window_size, width - window_size)
        window_size += step
        yield step


def ngram_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash every n-gram of ``width`` consecutive values."""
    hashes = values.astype(np.uint64)
    # Use a different salt per doubling step, or n-grams with swapped neighbours could collide.
    for step, salt in zip(
        _doubling_steps(width), np.arange(1, 65, dtype=np.uint64) * GOLDEN_RATIO_64
    ):
        hashes = mix64(hashes[:-step] + salt) + hashes[step:]
    return mix64(hashes)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of size ``width``.

    Hashes are compared by their upper 32 bits and ties go to the leftmost, so identical windows
    always select the same relative position.
    """
    keys = (hashes & ~LOW_32_BITS_MASK) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        keys = np.minimum(keys[:-step], keys[step:])
    return (keys & LOW_32_BITS_MASK).view(np.int64)
