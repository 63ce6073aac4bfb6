"""All-pairs shortest paths using path doubling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.workspace import materialize

# A path's cost and hop count are packed into one integer, so a single min() selects the
# lowest-cost path and breaks ties by fewest hops.
_LEG_BITS = 20


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``source``, ``target``, ``cost`` and ``legs`` for every reachable pair of nodes.

    ``edges`` has ``source``, ``target`` and a positive integer ``cost``, with no duplicate edges or
    self-loops. ``legs`` is the minimum hop count among the lowest-cost paths.

    Once all shortest paths of up to n hops are known, any longer one starts with a shortest path of
    exactly n hops. Each iteration extends only those, so the number of iterations is logarithmic
    in the hop count.
    """
    packed_length = F.shiftleft(F.col("cost").cast("long"), _LEG_BITS) + 1
    hops = F.col("length") % (1 << _LEG_BITS)
    paths = materialize(
        edges.select("source", "target", packed_length.alias("length")), "paths"
    )
    max_hops = 1
    while not (frontier := paths.filter(hops == max_hops)).isEmpty():
        extended_paths = (
            frontier.toDF("source", "via", "head")
            .join(paths.toDF("via", "target", "tail"), "via")
            .filter("source != target")
            .selectExpr("source", "target", "head + tail AS length")
        )
        by_pair = paths.union(extended_paths).groupBy("source", "target")
        paths = materialize(by_pair.agg(F.min("length").alias("length")), "paths")
        max_hops *= 2
    cost = F.shiftright("length", _LEG_BITS)
    return paths.select(
        "source", "target", cost.alias("cost"), hops.cast("int").alias("legs")
    )
