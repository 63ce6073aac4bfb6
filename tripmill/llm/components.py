"""Distributed connected components for document graphs that may not fit on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import store

EDGES_PER_TASK = 1 << 20
STAR_SCHEMA = "node long, root long"


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars rooted at each local component's minimum node."""
    edge_arrays = [np.column_stack(batch.columns) for batch in batches]
    if not edge_arrays:
        return
    nodes, endpoints = np.unique(
        np.concatenate(edge_arrays).ravel(), return_inverse=True
    )
    endpoints = endpoints.reshape(-1, 2)
    root = np.arange(len(nodes))
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    non_root_mask = nodes[root] != nodes
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "root": nodes[root][non_root_mask]}
    )


def _are_disjoint_stars(edges_df: DataFrame) -> bool:
    """Check that no node has multiple roots and no root has a root of its own."""
    nodes_df = edges_df.select(
        "node", F.lit(1).alias("roots"), F.lit(0).alias("is_root")
    )
    roles_df = nodes_df.union(edges_df.select("root", F.lit(0), F.lit(1)))
    role_counts_df = roles_df.groupBy("node").agg(
        (F.sum("roots") + F.max("is_root")).alias("ties")
    )
    return role_counts_df.filter("ties > 1").isEmpty()


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots_df = edges_df.groupBy(F.col("node").alias("middle")).agg(
        F.min("root").alias("least")
    )
    joined_df = edges_df.withColumnRenamed("root", "middle").join(
        store(min_roots_df, "least"), "middle", "left"
    )
    return joined_df.select("node", F.coalesce("least", "middle").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_roots_df = store(
        edges_df.groupBy("node").agg(F.min("root").alias("least")), "least"
    )
    rewired_df = (
        edges_df.join(min_roots_df, "node")
        .filter("root != least")
        .select("root", "least")
    )
    return min_roots_df.union(rewired_df).toDF("node", "root").distinct()


def connected_components(
    edges_df: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``component_id``, the minimum ID in its component.

    ``edges_df`` has two ID columns. Direction, duplicates, self-loops and edges with a null
    endpoint are ignored. Each iteration first contracts edges within bounded-size partitions,
    which resolves most small components immediately. The large-star and small-star steps of
    Kiveris et al. (2014) then shorten all remaining paths. To limit skew, high-degree nodes pass
    only through partial aggregations and splittable joins.
    """
    edges_df = store(edges_df.toDF("node", "root").dropna(), "links")
    while True:
        num_partitions = max(1, math.ceil(edges_df.count() / edges_per_task))
        stars_df = store(
            edges_df.repartition(num_partitions).mapInArrow(
                _contract_edges, STAR_SCHEMA
            ),
            "stars",
        )
        if num_partitions == 1 or _are_disjoint_stars(stars_df):
            return stars_df.toDF("doc_id", "component_id")
        edges_df = store(_small_star(_large_star(stars_df)), "links")


def with_components(df: DataFrame, components_df: DataFrame) -> DataFrame:
    """Add ``component_id`` to each row, defaulting to ``doc_id`` if it has no component mapping."""
    joined_df = df.join(components_df, "doc_id", "left")
    return joined_df.withColumn("component_id", F.coalesce("component_id", "doc_id"))
