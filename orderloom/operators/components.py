"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The algorithm
needs O(log^2 n) iterations even on long chains, never increases the edge count, and never builds
adjacency lists: each step is one `min` aggregation and one join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup
from orderloom.sources.folders import materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has two columns of the same orderable type. Edge direction and duplicates are
    ignored. A node that is missing from the result is its own root.
    """
    endpoints = edges.columns
    oriented_edges = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    edges = materialized(oriented_edges.filter("node != neighbour").distinct())
    while not _is_star_forest(edges):
        edges = materialized(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("neighbour", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(F.inline(F.array(F.struct("node", "neighbour"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("least")
    )
    return lookup(edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        "neighbour > node"
    )
    return (
        larger_neighbours.select("neighbour", "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbour = F.col("neighbour")
    source_node = F.when(neighbour == F.col("least"), F.col("node")).otherwise(
        neighbour
    )
    return (
        _with_min_neighbour(edges)
        .select(source_node, "least")
        .toDF("node", "neighbour")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    not_converged = (F.min("neighbour") < F.col("node")) & (F.count("*") > 1)
    return (
        edges_by_node.agg(not_converged.alias("unfinished"))
        .filter("unfinished")
        .isEmpty()
    )
