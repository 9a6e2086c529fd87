"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the
edge count never increases. No step collects a node's adjacency list, so a high-degree node costs
no more than its edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paytally.operators.skew import lookup_join
from paytally.sources.workspace import checkpoint


def connected_components(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node in its connected component.

    ``edges`` has the ``scope`` columns, ``node`` and ``other``. Each scope is a separate graph,
    and nodes that have only self-loops are omitted.
    """
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    non_loop_edges = edges.where(F.col("node") != F.col("other"))
    oriented_edges = checkpoint(non_loop_edges.select(*scope, *endpoints).distinct())
    while not _is_star_forest(oriented_edges, scope):
        oriented_edges = checkpoint(
            _small_star(_large_star(oriented_edges, scope), scope)
        )
    members = F.explode(F.array("node", "other")).alias("node")
    return oriented_edges.select(
        *scope, members, F.col("other").alias("component")
    ).distinct()


def _with_min_neighbour(edges: DataFrame, scope: list[str], endpoint: str) -> DataFrame:
    """Add ``lowest``, the minimum of the given endpoint and its neighbours."""
    min_neighbours = edges.groupBy(*scope, F.col("node").alias(endpoint)).agg(
        F.min("other").alias("lowest")
    )
    joined = lookup_join(edges, min_neighbours, [*scope, endpoint], "left")
    return joined.withColumn("lowest", F.coalesce("lowest", endpoint))


def _large_star(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    with_min = _with_min_neighbour(edges, scope, "other")
    return with_min.select(*scope, "node", F.col("lowest").alias("other"))


def _small_star(edges: DataFrame, scope: list[str]) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    with_min = _with_min_neighbour(edges, scope, "node")
    return with_min.select(
        *scope, node.alias("node"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: list[str]) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        *scope, F.posexplode(F.array("other", "node")).alias("is_upper", "end")
    )
    not_converged = (F.max("is_upper") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy(*scope, "end")
        .agg(not_converged.alias("open"))
        .where("open")
        .isEmpty()
    )
