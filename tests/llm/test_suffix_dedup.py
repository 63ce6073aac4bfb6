import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tripmill.llm.suffix_arrays import longest_previous_factors, sort_suffixes

# (minimum length, whether to keep the first occurrence, maximum bucket size before re-splitting)
SETTINGS = [
    (12, True, 10**6),
    (12, False, 10**6),
    (20, True, 30),
    (20, False, 30),
    (1, True, 10),
]


@settings(deadline=None, database=None)
@given(st.text("ab\0", min_size=6, max_size=80))
def test_longest_previous_factors_match_brute_force(text):
    depth = 6
    prefixes = [text[start : start + depth] for start in range(len(text) - depth + 1)]
    data = np.frombuffer(text.encode(), np.uint8)
    suffix_array, lcp = sort_suffixes(data, np.arange(len(prefixes)), depth)
    for start, factor in zip(suffix_array, longest_previous_factors(suffix_array, lcp)):
        matches = (
            os.path.commonprefix([prefixes[start], other]) for other in prefixes[:start]
        )
        assert factor == max(map(len, matches), default=0)
