"""Reports on the tournament/event/stage hierarchy, which may be deep or have orphans and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netcord.operators.hierarchy import (
    find_ancestor_pairs,
    classify_chains,
    find_roots,
    compute_subtree_totals,
)
from netcord.sources.tables import Source, open_tables

_EDGE_COLUMNS = ["competition_id AS id", "parent_id AS parent"]


def competition_roots(spark: SparkSession, source: Source) -> DataFrame:
    """Return each competition's root tournament and depth, or a `status` explaining why it has none.

    `status` is 'rooted', 'orphaned' (an ancestor is unknown), 'cyclic' or 'below_cycle'.
    """
    edges = open_tables(spark, source)["competitions"].selectExpr(*_EDGE_COLUMNS)
    return classify_chains(edges).toDF("competition_id", "status", "root_id", "depth")


def competition_ancestors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the transitive closure: every competition-ancestor pair with its shortest distance."""
    edges = open_tables(spark, source)["competitions"].selectExpr(*_EDGE_COLUMNS)
    return find_ancestor_pairs(edges).toDF("competition_id", "ancestor_id", "distance")


def competition_subtree_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return each parent's height and its counts of children, descendants and doubles descendants."""
    competitions = open_tables(spark, source)["competitions"]
    edges = competitions.selectExpr(
        *_EDGE_COLUMNS, "IF(lower(type) = 'doubles', 1, 0) AS weight"
    )
    child_counts = (
        edges.filter("parent != id").groupBy("parent").count().toDF("id", "child_count")
    )
    return (
        compute_subtree_totals(edges)
        .join(child_counts, "id")
        .join(competitions.selectExpr("competition_id AS id", "competition_name"), "id")
        .selectExpr(
            "id AS competition_id",
            "competition_name",
            "child_count",
            "descendants AS descendant_count",
            "weight AS doubles_count",
            "height",
        )
    )


def inherit_competition_category(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each competition's category.

    An unset or unknown category is inherited from the nearest ancestor with a known one, if any.
    """
    tables = open_tables(spark, source)
    competitions = tables["competitions"]
    joined_df = competitions.join(tables["categories"], "category_id", "left")
    # Drop each categorised competition's parent edge so it is the root of those inheriting from it.
    edges = joined_df.selectExpr(
        "competition_id AS id", "IF(category_name IS NULL, parent_id, NULL) AS parent"
    )
    category_sources = joined_df.filter("category_name IS NOT NULL").selectExpr(
        "competition_id AS source_id", "category_id", "category_name"
    )
    roots = find_roots(edges).toDF("competition_id", "source_id", "distance")
    return (
        competitions.select("competition_id")
        .join(roots.join(category_sources, "source_id"), "competition_id", "left")
        .select(
            "competition_id", "category_id", "category_name", "source_id", "distance"
        )
    )
