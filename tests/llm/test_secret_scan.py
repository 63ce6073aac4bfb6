"""Tests for secret scanning. All credentials are synthetic."""

import random
import string

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from tests.support import assert_same_rows, make_df
from tripmill.llm.secret_scan import CHARACTER_CLASSES, peak_entropy

RANDOM_KEY = "q7Zx2Lk9Vb4Tn8Rw1Ym5Hc3Js6Df0Gp"


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda characters: characters.kind
)
def test_sliding_window_peak_entropy_matches_brute_force(spark, characters):
    rng = random.Random(2)
    alphabets = (
        characters.alphabet[: rng.randint(1, len(characters.alphabet))]
        for _ in range(50)
    )
    values = [
        "".join(rng.choices(alphabet, k=rng.randint(24, 90))) for alphabet in alphabets
    ]
    df = make_df(spark, zip(values), "value string")
    actual_df = df.withColumn("bits", peak_entropy(F.col("value"), characters))
    assert_same_rows(
        actual_df, [(v, brute_force.peak_entropy(v, characters.window)) for v in values]
    )
