import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tripmill.llm.hidden_markov import HiddenMarkovModel
from tripmill.llm.queries import language_model_scores
from tripmill.llm.text_arrays import sizes_to_offsets

STATES, SYMBOLS = 3, 4


def make_zero_counts():
    return HiddenMarkovModel.from_vector(
        np.zeros((1 + STATES + SYMBOLS) * STATES), STATES
    )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(7)
    model = HiddenMarkovModel(
        rng.dirichlet(np.ones(STATES)),
        rng.dirichlet(np.ones(STATES), STATES),
        rng.dirichlet(np.ones(SYMBOLS), STATES).T,
    )
    sequences = [rng.integers(SYMBOLS, size=length) for length in (2, 5, 1, 5, 3)]
    expected, log_likelihoods = make_zero_counts(), []
    for symbols in sequences:
        paths = [
            np.array(path)
            for path in itertools.product(range(STATES), repeat=len(symbols))
        ]
        joint_probs = [
            model.initial[path[0]]
            * model.transition[path[:-1], path[1:]].prod()
            * model.emission[symbols, path].prod()
            for path in paths
        ]
        log_likelihoods.append(math.log10(sum(joint_probs)))
        for path, posterior in zip(paths, joint_probs / sum(joint_probs)):
            expected.initial[path[0]] += posterior
            np.add.at(expected.transition, (path[:-1], path[1:]), posterior)
            np.add.at(expected.emission, (symbols, path), posterior)

    packed = (np.concatenate(sequences), sizes_to_offsets([*map(len, sequences)]))
    counts = make_zero_counts()
    model.add_expected_counts(*packed, counts)
    assert model.log10_likelihoods(*packed) == pytest.approx(log_likelihoods)
    assert all(map(np.allclose, counts, expected))


def test_model_beats_unigram_baseline_on_held_out_documents(spark, tables):
    held_out_df = language_model_scores(spark, tables).filter("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.97 * base_score
