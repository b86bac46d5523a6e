"""Partial aggregates of ranking rows that can be merged across competitors or batches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def totals_per_competitor(rankings: DataFrame) -> DataFrame:
    """Compute ranking_rows, total_points, max_points and latest_date per competitor_id.

    Pre-aggregating reduces each competitor's rankings to a single row before a join.
    """
    return rankings.groupBy("competitor_id").agg(
        F.count("*").alias("ranking_rows"),
        F.sum("points").alias("total_points"),
        F.max("points").alias("max_points"),
        F.max("ranking_date").alias("latest_date"),
    )


def merge_totals(totals: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge partial aggregates into one row per group."""
    return totals.groupBy(*group_cols).agg(
        F.sum("ranking_rows").alias("ranking_rows"),
        F.sum("total_points").alias("total_points"),
        F.max("max_points").alias("max_points"),
        F.max("latest_date").alias("latest_date"),
    )
