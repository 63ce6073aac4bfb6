"""The two executor-side steps of suffix array deduplication: segmentation and repeat detection.

A *segment* is a run of consecutive suffixes of one text, identified by ``doc_id``, the byte offset
of its first suffix, and the number of ``suffixes``. Suffixes shorter than ``min_length`` bytes are
ignored.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tripmill.llm.text_arrays import (
    bounded_slices,
    expand_run_indices,
    ngram_hashes,
    mix64,
    sizes_to_offsets,
    get_text_buffers,
    sliding_window_argmin,
)

SEGMENT_SCHEMA = (
    "doc_id long, origin long, start long, suffixes long, anchor long, content long, "
    "periodic boolean"
)
REPEAT_SCHEMA = "doc_id long, start long, suffixes long"

SEGMENT_BATCH_SUFFIXES = 1 << 15
SORT_BATCH_SUFFIXES = 1 << 12


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows with equal values in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def _segment_suffixes(
    data: np.ndarray, offsets: np.ndarray, min_length: int, anchor_length: int
) -> tuple:
    """Split the suffixes in ``data`` into segments. Texts may extend past either end of ``data``."""
    hashes = ngram_hashes(data, anchor_length)
    anchor_positions = sliding_window_argmin(hashes, min_length - anchor_length + 1)
    anchors = hashes[anchor_positions]
    text_bounds = np.concatenate((offsets, offsets - min_length + 1)).clip(
        0, len(anchors)
    )
    bounds = np.union1d(_run_starts(anchors), text_bounds)

    # Only periodic text has long runs of one anchor. Splitting them yields mostly identical chunks.
    run_idx, chunk_idx = expand_run_indices(-(-np.diff(bounds) // min_length))
    first = bounds[run_idx] + chunk_idx * min_length
    last = np.minimum(first + min_length, bounds[run_idx + 1]) - 1
    text_idx = np.searchsorted(offsets, first, "right") - 1
    in_bounds = first + min_length <= offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    first = first[in_bounds]
    last = last[in_bounds]

    digest = (last - first).view(np.uint64)
    for shift in range(0, 2 * min_length, anchor_length):
        digest = (
            mix64(digest)
            + hashes[np.minimum(first + shift, last + min_length - anchor_length)]
        )
    periodic = anchor_positions[first] != anchor_positions[last]
    return (
        text_idx,
        first - offsets[text_idx],
        last - first + 1,
        anchors[first],
        digest,
        periodic,
    )


def cut_segments(
    min_length: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split each ``text``, which starts at byte offset ``origin`` in its document, into segments.

    A suffix's ``anchor`` is its minimizer: the minimum hash of the ``anchor_length``-byte n-grams
    in its first ``min_length`` bytes. All suffixes in a segment have the same anchor. ``content``
    is a hash of the segment's bytes. ``periodic`` flags segments that contain their anchor more
    than once, the only case in which two suffixes of the same segment can match.
    """
    for batch in batches:
        data, offsets = get_text_buffers(batch["text"])
        parts = []
        for begin in range(0, len(data) - min_length + 1, SEGMENT_BATCH_SUFFIXES):
            end = min(begin + SEGMENT_BATCH_SUFFIXES + min_length - 1, len(data))
            low, high = np.searchsorted(offsets, [begin + 1, end])
            rel_offsets = offsets[low - 1 : high + 1] - begin
            text_idx, *rest = _segment_suffixes(
                data[begin:end], rel_offsets, min_length, anchor_length
            )
            parts.append((text_idx + low - 1, *rest))
        if parts:
            text_idx, start, n_suffixes, anchor, digest, periodic = map(
                np.concatenate, zip(*parts)
            )
            origin = batch["origin"].to_numpy()[text_idx]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(text_idx),
                    "origin": origin,
                    "start": origin + start,
                    "suffixes": n_suffixes,
                    "anchor": anchor.view(np.int64),
                    "content": digest.view(np.int64),
                    "periodic": periodic,
                }
            )


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the suffixes at ``starts``.

    Only the first ``depth`` bytes are compared, and every suffix must be at least that long.
    """
    prefixes = sliding_window_view(data, depth)[starts]
    keys = pa.Array.from_buffers(
        pa.binary(depth), len(starts), [None, pa.py_buffer(prefixes)]
    )
    order = pc.sort_indices(keys).to_numpy().view(np.int64)
    prefixes = prefixes[order]
    mismatches = np.ones((len(starts), depth + 1), bool)
    np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :-1])
    return order, mismatches.argmax(axis=1)


def _lcp_with_previous_smaller(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding suffix that has a smaller position.

    Uses vectorized pointer jumping, tracking the minimum LCP along each path.
    """
    pointers = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.arange(len(positions))
    while True:
        active = active[
            (min_lcp[active] > 0) & (positions[pointers[active]] > positions[active])
        ]
        if not len(active):
            return min_lcp
        targets = pointers[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[targets])
        pointers[active] = pointers[targets]


def longest_previous_factors(positions: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return the length of each sorted suffix's longest match starting at a smaller position.

    That match is always with the previous or next smaller position in suffix array order.
    """
    prev_lcp = _lcp_with_previous_smaller(positions, lcp)
    next_lcp = _lcp_with_previous_smaller(positions[::-1], np.append(0, lcp[:0:-1]))
    return np.maximum(prev_lcp, next_lcp[::-1])


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch segments sorted by anchor into small blocks, keeping each anchor's rows together."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        starts = _run_starts(batch["anchor"].to_numpy())
        sizes = np.add.reduceat(batch["suffixes"].to_numpy(), starts)
        for buckets in bounded_slices(sizes[:-1], SORT_BATCH_SUFFIXES):
            yield batch[starts[buckets.start] : starts[buckets.stop]]
        pending = [batch[starts[-1] :]]
    yield from pending


def find_repeats(
    min_length: int, keep_first: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield runs of suffixes matching an earlier suffix, or any other if ``keep_first`` is false."""
    for block in _rebatch_by_anchor(batches):
        doc_id, start, n_suffixes = (
            block[c].to_numpy() for c in ("doc_id", "start", "suffixes")
        )
        data, offsets = get_text_buffers(block["text"])
        segment_idx, suffix_idx = expand_run_indices(n_suffixes)
        order, lcp = sort_suffixes(data, offsets[segment_idx] + suffix_idx, min_length)

        corpus_order = np.lexsort((start, doc_id))
        first_position = np.empty_like(start)
        first_position[corpus_order] = sizes_to_offsets(n_suffixes[corpus_order])[:-1]
        positions = (first_position[segment_idx] + suffix_idx)[order]
        match_lengths = longest_previous_factors(positions, lcp)
        if not keep_first:
            match_lengths = np.maximum(
                match_lengths, longest_previous_factors(-positions, lcp)
            )

        is_repeat = np.empty(len(order), bool)
        is_repeat[order] = match_lengths >= min_length
        runs = _run_starts(segment_idx, is_repeat)
        lengths = np.diff(runs, append=len(is_repeat))[is_repeat[runs]]
        runs = runs[is_repeat[runs]]
        rows = segment_idx[runs]
        yield pa.record_batch(
            {
                "doc_id": doc_id[rows],
                "start": start[rows] + suffix_idx[runs],
                "suffixes": lengths,
            }
        )
