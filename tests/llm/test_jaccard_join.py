import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import make_df, collect_rows
from tripmill.llm.jaccard_join import hamming_distance
from tripmill.llm.shingles import parity_bitmap

# (words per shingle, similarity threshold, documents per tile side)
SETTINGS = [(3, 0.9, 2048), (5, 0.8, 4), (1, 0.5, 16), (2, 1.0, 4)]


def test_hamming_distance_is_tight_lower_bound_across_bitmap_widths(spark):
    rng = np.random.default_rng(6)
    rows = []
    for size in (3, 30, 60, 250, 1000):
        hashes = rng.integers(2**64, size=size + size // 5, dtype=np.uint64)
        left, right = hashes[:size], hashes[size // 10 :]
        rows.append(
            (parity_bitmap(left), parity_bitmap(right), len(np.setxor1d(left, right)))
        )
    pairs_df = make_df(spark, rows, "a array<long>, b array<long>, differing long")
    bounds_df = pairs_df.select(hamming_distance(F.col("a"), F.col("b")), "differing")
    for bound, symmetric_diff_size in collect_rows(bounds_df):
        assert 0.7 * symmetric_diff_size <= bound <= symmetric_diff_size
