import numpy as np
import pytest

from tests.support import assert_same_rows, make_df, prepare_trips_in_pandas
from tripmill.operators.pagerank import weighted_pagerank
from tripmill.plans.routes import zone_flow_rank
from tripmill.schema import ROUTE

EDGE_SCHEMA = "source bigint, target bigint, weight bigint"

# Node 1 has a high-weight self-loop, node 4 is dangling and node -1 has no incoming edges.
EDGES = [
    (1, 1, 30),
    (1, 2, 10),
    (1, 4, 10),
    (2, 1, 3),
    (2, 2, 1),
    (2, 4, 1),
    (-1, 1, 1),
]


def compute_exact_pagerank(edges, damping=0.85):
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: position for position, node in enumerate(nodes)}
    n = len(nodes)
    weights = np.zeros((n, n))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    transitions = np.where(weights.any(axis=1, keepdims=True), weights, 1.0)
    transitions /= transitions.sum(axis=1, keepdims=True)
    ranks = (
        np.linalg.solve(np.eye(n) - damping * transitions.T, np.full(n, 1 - damping))
        / n
    )
    return list(zip(nodes, weights.sum(axis=1), weights.sum(axis=0), ranks))


def test_zone_flow_rank_matches_exact_pagerank(spark, any_tables):
    route_counts = prepare_trips_in_pandas(any_tables).groupby(list(ROUTE)).size()
    edges = [
        (int(source), int(target), count)
        for (source, target), count in route_counts.items()
    ]
    assert_same_rows(zone_flow_rank(spark, any_tables), compute_exact_pagerank(edges))


def test_handles_self_loops_and_dangling_nodes(spark):
    assert_same_rows(
        weighted_pagerank(make_df(spark, EDGES, EDGE_SCHEMA)),
        compute_exact_pagerank(EDGES),
    )


def test_converges_on_periodic_graph(spark):
    edges = [(1, 2, 1), (2, 1, 1), (3, 1, 1)]
    assert_same_rows(
        weighted_pagerank(make_df(spark, edges, EDGE_SCHEMA)),
        compute_exact_pagerank(edges),
    )


def test_rejects_invalid_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        weighted_pagerank(make_df(spark, EDGES, EDGE_SCHEMA), damping=1.0)
