"""Deduplicate the append-only rankings table to one observation per competitor and date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from netcord.operators.partitioning import (
    prepare_for_repartition,
    get_row_count_and_hot_keys,
    spread,
)
from netcord.schema import RANKING_METRICS

OBSERVATION_KEY = ["competitor_id", "ranking_date"]
HAS_OBSERVATION_KEY = "competitor_id IS NOT NULL AND ranking_date IS NOT NULL"


def observations(
    rankings: DataFrame, figures: Sequence[str] = RANKING_METRICS
) -> DataFrame:
    """Return the last loaded row for each competitor and date, dropping rows where either is null.

    The result has the key, `day` (the date as an integer, for range frames), `rank_id` and the
    metric columns in `figures`. Rows are partially aggregated map-side. Even a placeholder
    competitor with a third of all rows ends up with one row per date, so windows partitioned by
    competitor are safe from skew.
    """
    latest_metrics = [F.max_by(name, "rank_id").alias(name) for name in figures]
    grouped = rankings.filter(HAS_OBSERVATION_KEY).groupBy(OBSERVATION_KEY)
    day = F.unix_date("ranking_date").alias("day")
    return grouped.agg(day, F.max("rank_id").alias("rank_id"), *latest_metrics)


def career_observations(rankings: DataFrame) -> DataFrame:
    """Return `observations` for the full history, partitioned by competitor with bounded task size.

    The history has few duplicates, so map-side aggregation would buffer a task's entire input for
    no benefit. Only hot competitors are pre-aggregated. Downstream windows, aggregations and joins
    by competitor need no further shuffle. `rankings` is scanned several times, so it should be
    materialized.
    """
    rows = rankings.filter(HAS_OBSERVATION_KEY).select(
        *OBSERVATION_KEY, "rank_id", *RANKING_METRICS
    )
    row_count, hot_keys = get_row_count_and_hot_keys(rows, "competitor_id")
    if hot_keys:
        is_hot = F.col("competitor_id").isin(hot_keys)
        rows = rows.filter(~is_hot).unionByName(
            observations(rows.filter(is_hot)).drop("day")
        )
    return observations(
        spread(prepare_for_repartition(rows, row_count), row_count, "competitor_id")
    )


def latest_date(rankings: DataFrame) -> Column:
    """Return the latest `ranking_date` as a scalar subquery, which allows partition pruning."""
    return rankings.select(F.max("ranking_date")).scalar()


def get_latest_rankings(rankings: DataFrame) -> DataFrame:
    """Return all rows for the latest `ranking_date` in the table."""
    return rankings.filter(F.col("ranking_date") == latest_date(rankings))


def current_standings(rankings: DataFrame) -> DataFrame:
    """Return one observation for each competitor ranked on the latest date."""
    return observations(get_latest_rankings(rankings))


def competitor_history_window() -> WindowSpec:
    """Return a window partitioned by competitor and ordered by date. Range frames are in days."""
    return Window.partitionBy("competitor_id").orderBy("day")
