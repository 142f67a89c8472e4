"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
never increases, and the number of iterations is polylogarithmic in component size, regardless of diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recension.plans.groups import SkewAwareGroups
from recension.plans.scratch import ScratchSpace, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in the undirected edges (a, b) to `root`, the smallest node in its component.

    Roots and isolated nodes are omitted from the result.
    """
    with ScratchSpace(edges.sparkSession) as scratch:
        oriented_edges = edges.filter("a <> b").selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        )
        links = scratch.keep(oriented_edges.distinct())
        while not _is_star_forest(links):
            # Large-star never increases a node's number of smaller neighbours, so one skew check covers both steps.
            nodes = SkewAwareGroups(_symmetrize_edges(links), ["node"])
            for step in (_large_star, _small_star):
                links = scratch.keep(step(links, nodes).distinct())
        return stored(links.selectExpr("node", "neighbour AS root"))


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.selectExpr(
        "stack(2, node, neighbour, neighbour, node) AS (node, neighbour)"
    )


def _with_min_neighbour(links: DataFrame, nodes: SkewAwareGroups) -> DataFrame:
    return nodes.join(
        links, links.groupBy("node").agg(F.min("neighbour").alias("lowest"))
    )


def _large_star(links: DataFrame, nodes: SkewAwareGroups) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(_symmetrize_edges(links), nodes)
        .filter("neighbour > node")
        .selectExpr("neighbour AS node", "least(node, lowest) AS neighbour")
    )


def _small_star(links: DataFrame, nodes: SkewAwareGroups) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(links, nodes).selectExpr(
        "IF(neighbour = lowest, node, neighbour) AS node", "lowest AS neighbour"
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    return (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("neighbour").alias("lowest"), F.max("neighbour").alias("highest"))
        .filter("lowest < node AND lowest <> highest")
        .isEmpty()
    )
