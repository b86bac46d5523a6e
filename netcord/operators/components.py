"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.operators.hierarchy import find_roots
from netcord.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (id, component) for every node in `edges(left, right)` connected to another node.

    Each component is labelled with its minimum id. In each iteration, every node with a smaller
    neighbour takes the smallest as its parent, and the resulting trees are contracted to their
    roots. Every two iterations at least halve the number of connected nodes.
    """
    edges = _deduplicate_edges(edges)
    labels = edges.toDF("id", "component").limit(0)
    contractions = []
    while not edges.isEmpty():
        parent_links = (
            edges.selectExpr("stack(2, left, NULL, right, left) AS (id, parent)")
            .groupBy("id")
            .agg(F.min("parent").alias("parent"))
        )
        roots = find_roots(materialize(parent_links)).select("id", "root")
        contractions.append(roots)
        edges = _deduplicate_edges(
            edges.join(roots.toDF("left", "left_root"), "left")
            .join(roots.toDF("right", "right_root"), "right")
            .selectExpr("left_root AS left", "right_root AS right")
        )
    for roots in reversed(contractions):
        labels = roots.join(
            labels.toDF("root", "component"), "root", "left"
        ).selectExpr("id", "coalesce(component, root) AS component")
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges with the smaller id on the left, dropping self-loops."""
    normalized = edges.filter("left != right").selectExpr(
        "least(left, right) AS left", "greatest(left, right) AS right"
    )
    return materialize(normalized.distinct())
