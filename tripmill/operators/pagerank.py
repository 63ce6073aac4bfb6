"""Weighted PageRank using power iteration.

Teleportation is modelled with a virtual hub node: every node links to the hub, and the hub links
uniformly to every node. This preserves the ratios between the other nodes' ranks and reduces each
iteration to one join and one sum. No global sum is needed, so many iterations can run in one query.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.operators.aggregates import grand_total
from tripmill.workspace import materialize

# Iterations to run before materializing the ranks (to truncate lineage) and checking convergence.
STEPS_PER_QUERY = 12

# Node keys are integer ids cast to strings, so they cannot collide with the hub's key.
_HUB = "hub"


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints_expr = (
        "stack(2, source, weight, 0L, target, 0L, weight) AS (node, leaving, arriving)"
    )
    return (
        edges.selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(F.sum("leaving").alias("out_weight"), F.sum("arriving").alias("in_weight"))
        .withColumn("key", F.col("node").cast("string"))
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, node_count: int, damping: float
) -> DataFrame:
    """Return the transition probability (``chance``) from each ``key`` to each ``next_key``."""
    edge_transitions = edges.join(nodes, F.col("source") == F.col("node")).select(
        "key",
        F.col("target").cast("string"),
        damping * F.col("weight") / F.col("out_weight"),
    )
    teleport_prob = F.when(F.col("out_weight") > 0, 1 - damping).otherwise(1.0)
    to_hub = nodes.select("key", F.lit(_HUB), teleport_prob)
    from_hub = nodes.select(F.lit(_HUB), "key", F.lit(damping / node_count))
    self_loop = edges.sparkSession.range(1).select(
        F.lit(_HUB), F.lit(_HUB), F.lit(1 - damping)
    )
    return (
        edge_transitions.union(to_hub)
        .union(from_hub)
        .union(self_loop)
        .toDF("key", "next_key", "chance")
    )


def _propagate_ranks(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run one power iteration. The update is linear, so ``change`` propagates like ``rank``."""
    by_target = transitions.join(ranks, "key").groupBy(F.col("next_key").alias("key"))
    return by_target.agg(
        F.expr("sum(rank * chance) AS rank"), F.expr("sum(change * chance) AS change")
    )


def weighted_pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-11
) -> DataFrame:
    """Return ``node``, ``out_weight``, ``in_weight`` and ``rank`` for each node of a graph.

    ``edges`` has integer columns ``source``, ``target`` and a positive ``weight``. Each node
    distributes its rank over its outgoing edges in proportion to their weights; dangling nodes
    distribute theirs uniformly to all nodes. Ranks sum to 1. Iteration stops once the L1 norm of
    the rank change is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError("The damping factor must lie between 0 and 1.")
    edges = materialize(edges, "edges")
    nodes = materialize(_compute_degrees(edges), "nodes")
    node_count = nodes.count()
    if node_count == 0:
        return nodes.drop("key").withColumn("rank", F.lit(0.0))
    transitions = materialize(
        _build_transitions(edges, nodes, node_count, damping).hint("rebalance"), "moves"
    )

    # Initialize the ranks with the first step of a random walk from the hub.
    ranks = transitions.filter(F.col("key") == _HUB).selectExpr(
        "next_key AS key",
        "chance AS rank",
        f"chance - int(next_key = '{_HUB}') AS change",
    )
    # Each iteration shrinks the change by at least the damping factor, so this bound always holds.
    for _ in range(math.ceil(math.log(tolerance / 2, damping) / STEPS_PER_QUERY)):
        for _ in range(STEPS_PER_QUERY):
            ranks = _propagate_ranks(ranks, transitions)
        ranks = materialize(ranks, "ranks")
        if ranks.agg(F.sum(F.abs("change"))).first()[0] < tolerance:
            break

    rank = F.col("rank") / grand_total(ranks.filter(F.col("key") != _HUB), "rank")
    return nodes.join(ranks, "key").select(
        "node", "out_weight", "in_weight", rank.alias("rank")
    )
