"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from plaudit.llm.skew import with_group_aggregates
from plaudit.runtime.workspace import checkpoint

_SYMMETRIC_EDGES = "stack(2, a, b, b, a) AS (a, b)"


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)``. A component's id is its smallest node.

    That root node has no output row. Iterations are roughly logarithmic in the longest path length.
    """
    oriented_edges = edges.selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    edges = checkpoint(oriented_edges.filter("a > b").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
    return edges.toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    neighbors = with_group_aggregates(
        edges.selectExpr(_SYMMETRIC_EDGES), ["a"], spread_by="b", lowest="min(b)"
    )
    return neighbors.filter("b > a").select("b", least("a", "lowest")).toDF("a", "b")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum among them."""
    smaller_neighbors = with_group_aggregates(
        edges, ["a"], spread_by="b", lowest="min(b)"
    )
    return (
        smaller_neighbors.selectExpr("if(b = lowest, a, b)", "lowest")
        .toDF("a", "b")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    edges_by_node = edges.selectExpr(_SYMMETRIC_EDGES).groupBy("a")
    node_status = edges_by_node.agg(
        expr("count(*) > 1 AND min(b) < a").alias("is_unsettled")
    )
    return node_status.filter("is_unsettled").isEmpty()
