"""Reports on ranking rows and their competitors.

Except for current-week reports, these cover all history, including undated and duplicate rows.
Ranking rows with a null or unknown competitor are excluded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.functions.text import fold_case_and_accents
from netcord.operators.joins import top_k_join
from netcord.operators.observations import current_standings, get_latest_rankings
from netcord.sources.tables import Source, Tables, open_tables

_METRIC_COLUMNS = ["rank_pos", "points", "movement", "competitions_played"]

# The unique rank_id breaks ties and lets a sort spread a skewed rank across several tasks.
_RANK_ORDER = ["rank_pos", "rank_id"]


def competitors_with_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return all competitors and their rankings by rank; unranked ones come first, one row each.

    Uses an inner join plus an anti join, because Spark cannot split a skewed key on the nullable
    side of an outer join.
    """
    tables = open_tables(spark, source)
    ranked_ids = tables["competitor_rankings"].select("competitor_id").distinct()
    unranked = tables["competitors"].join(ranked_ids, "competitor_id", "anti")
    combined = _rankings_with_competitors(tables).unionByName(
        unranked, allowMissingColumns=True
    )
    return combined.orderBy(*_RANK_ORDER, "competitor_id").select(
        "competitor_id", "name", *_METRIC_COLUMNS
    )


def top_ranked_competitors(
    spark: SparkSession, source: Source, max_rank: int = 5
) -> DataFrame:
    """Return rankings at `max_rank` or better, best first. The row count can far exceed `max_rank`."""
    top_ranked = _rankings_with_competitors(open_tables(spark, source)).filter(
        F.col("rank_pos") <= max_rank
    )
    return top_ranked.orderBy(_RANK_ORDER).select(
        "competitor_id", "name", "rank_pos", "points"
    )


def stable_rank_competitors(spark: SparkSession, source: Source) -> DataFrame:
    """Return rankings with a stored movement of 0, which is also the default for a missing value."""
    stable = _rankings_with_competitors(open_tables(spark, source)).filter(
        "movement = 0"
    )
    return stable.select("competitor_id", "name", "rank_pos", "movement")


def latest_top_points(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """The `k` highest scores of the latest ranking date; ties go to the row loaded first."""
    leaders = get_current_leaders(open_tables(spark, source), k)
    return leaders.select("competitor_id", "name", "points", "ranking_date")


def ranking_leaderboard(spark: SparkSession, source: Source, k: int = 50) -> DataFrame:
    """Return the top `k` ranking rows by rank; ties go to the row loaded first."""
    tables = open_tables(spark, source)
    rankings = tables["competitor_rankings"]
    competitors = tables["competitors"]
    top_ranked = top_k_join(rankings, competitors, "competitor_id", _RANK_ORDER, k)
    return top_ranked.select("name", "country", *_METRIC_COLUMNS)


def search_competitors(
    spark: SparkSession,
    source: Source,
    fragment: str = "RO",
    min_rank: int = 1,
    max_rank: int = 100,
    min_points: int = 50,
) -> DataFrame:
    """Search the current standings by name substring, ignoring case and accents."""
    tables = open_tables(spark, source)
    standings = current_standings(tables["competitor_rankings"]).filter(
        F.col("rank_pos").between(min_rank, max_rank) & (F.col("points") >= min_points)
    )
    # Catalyst does not push down the accent-folding filter, so apply it before the join.
    matches = tables["competitors"].filter(
        fold_case_and_accents("name").contains(fold_case_and_accents(F.lit(fragment)))
    )
    joined = standings.join(matches, "competitor_id")
    return joined.select("competitor_id", "name", "country", "rank_pos", "points")


def get_current_leaders(tables: Tables, k: int) -> DataFrame:
    """Return the sorted rows for `latest_top_points` with all ranking and competitor columns."""
    latest_rankings = get_latest_rankings(tables["competitor_rankings"]).join(
        tables["competitors"], "competitor_id"
    )
    return latest_rankings.orderBy(F.desc("points"), "rank_id").limit(k)


def _rankings_with_competitors(tables: Tables) -> DataFrame:
    return tables["competitor_rankings"].join(tables["competitors"], "competitor_id")
