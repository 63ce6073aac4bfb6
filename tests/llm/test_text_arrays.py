import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tripmill.llm.text_arrays import (
    bounded_slices,
    ngram_hashes,
    sliding_window_argmin,
)

no_deadline = settings(deadline=None, database=None)


def assert_one_to_one(values, hashes):
    assert len(values) == len(hashes)
    assert len(set(values)) == len(set(hashes)) == len(set(zip(values, hashes)))


@no_deadline
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 13))
def test_hashes_are_equal_iff_ngrams_are_equal(values, width):
    ngrams = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    assert_one_to_one(ngrams, ngram_hashes(np.array(values, np.uint8), width))


@pytest.mark.parametrize("width, alphabet", [(3, 64), (4, 24), (9, 4), (18, 2)])
def test_short_ngrams_over_small_alphabets_have_no_hash_collisions(width, alphabet):
    ngrams = np.indices([alphabet] * width, np.uint8).reshape(width, -1).T
    assert len(np.unique(ngram_hashes(ngrams.ravel(), width)[::width])) == len(ngrams)


@no_deadline
@given(st.lists(st.integers(0, 5), max_size=40), st.integers(1, 9))
def test_sliding_window_argmin_returns_leftmost_minimum(values, width):
    windows = (range(start, start + width) for start in range(len(values) - width + 1))
    expected = [min(window, key=values.__getitem__) for window in windows]
    assert (
        sliding_window_argmin(np.array(values, np.uint64) << 32, width).tolist()
        == expected
    )


def test_oversized_item_gets_its_own_slice():
    slices = bounded_slices(np.array([2, 3, 9, 1, 0, 4, 1]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 6),
        (6, 7),
    ]
