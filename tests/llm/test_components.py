import random

import pytest

from tests.llm import brute_force
from tests.support import assert_same_rows, make_df
from tripmill.llm.components import connected_components


@pytest.mark.parametrize("links_per_task", [10**6, 40], ids=["one task", "many tasks"])
def test_labels_chains_stars_and_self_loops_with_min_id(spark, links_per_task):
    rng = random.Random(4)
    chain = rng.sample(range(-30, 30), 60)
    edges = [*zip(chain, chain[1:]), (7, 7), (300, 300)]
    edges += [(200, leaf) for leaf in range(100, 160)]
    edges += [(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(30)]
    edges_df = make_df(spark, [*edges, *edges[:5], (None, 1)], "a long, b long")
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(edges_df, links_per_task)
    assert_same_rows(
        actual_df,
        [(node, min_id) for node, min_id in expected.items() if node != min_id],
    )
