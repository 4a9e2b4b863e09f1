"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It never increases
the edge count, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.skew import find_hot_keys, salted_join
from tillworks.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column undirected edge list to its ``root``, the smallest node in its component.

    Root nodes, including nodes that have only self-loops, have no output row.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    current_edges = written(
        oriented_edges.where(F.col("high") != F.col("low")).distinct()
    )
    while not _is_star_forest(current_edges):
        current_edges = written(_small_star(written(_large_star(current_edges))))
    return current_edges.toDF("node", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions."""
    return edges.selectExpr("stack(2, high, low, low, high) AS (node, neighbour)")


def _with_min_neighbour(
    edges: DataFrame, join_key: str, min_nodes: DataFrame
) -> DataFrame:
    return salted_join(
        edges,
        min_nodes.toDF(join_key, "least"),
        [join_key],
        find_hot_keys(edges, join_key),
        "inner",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.least("node", F.min("neighbour")))
    )
    return _with_min_neighbour(edges, "low", min_nodes).select(
        "high", F.col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = _with_min_neighbour(edges, "high", edges.groupBy("high").agg(F.min("low")))
    relinked_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        relinked_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have no other neighbours."""
    has_smaller = F.bool_or(F.col("neighbour") < F.col("node"))
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg((has_smaller & (F.count("*") > 1)).alias("unsettled"))
    )
    return nodes.where("unsettled").isEmpty()
