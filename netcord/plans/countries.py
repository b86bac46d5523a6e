"""Reports that compare countries. Names match exactly, and an empty name counts as a country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.functions.numbers import exact_mean
from netcord.operators.joins import prefilter
from netcord.operators.observations import current_standings
from netcord.operators.selection import top_k_with_ties
from netcord.operators.totals import merge_totals, totals_per_competitor
from netcord.sources.tables import Source, Tables, open_tables


def competitor_count_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count ranked and unranked competitors per country, highest count first."""
    by_country = open_tables(spark, source)["competitors"].groupBy("country")
    counts = by_country.agg(F.count("*").alias("competitor_count"))
    return counts.orderBy(F.desc("competitor_count"), "country")


def country_total_points(
    spark: SparkSession, source: Source, name: str = "Croatia", code: str = "HRV"
) -> DataFrame:
    """Sum all-time points per (country, country_code) pair that matches `name` or `code`."""
    tables = open_tables(spark, source)
    matches_country = (F.col("country") == name) | (F.col("country_code") == code)
    competitors = tables["competitors"].filter(matches_country)
    rankings = prefilter(
        tables["competitor_rankings"], competitors.select("competitor_id")
    )
    totals = _competitor_totals(
        Tables.of(competitors=competitors, competitor_rankings=rankings)
    )
    group_cols = ["country", "country_code"]
    return merge_totals(totals, group_cols).select("total_points", *group_cols)


def country_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ranking row count and mean points per country, highest count first.

    Despite its name, `competitor_count` counts ranking rows.
    """
    totals = _competitor_totals(open_tables(spark, source))
    return (
        merge_totals(totals, ["country"])
        .select(
            "country",
            F.col("ranking_rows").alias("competitor_count"),
            exact_mean(F.col("total_points"), F.col("ranking_rows"), 4).alias(
                "avg_points"
            ),
        )
        .orderBy(F.desc("competitor_count"), "country")
    )


def country_top_competitors(
    spark: SparkSession, source: Source, k: int = 3
) -> DataFrame:
    """Return each country's top `k` competitors by current-week points; ties share a rank."""
    tables = open_tables(spark, source)
    standings = current_standings(tables["competitor_rankings"])
    joined_df = standings.join(tables["competitors"], "competitor_id")
    return top_k_with_ties(joined_df, "country", "points", k).selectExpr(
        "country",
        "place AS national_rank",
        "competitor_id",
        "name",
        "points",
        "rank_pos",
    )


def country_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate venues, complexes, competitors and current standings by upper-cased country code."""
    tables = open_tables(spark, source)
    country_code = F.upper("country_code").alias("country_code")
    venue_stats = (
        tables["venues"]
        .groupBy(country_code)
        .agg(
            F.count("*").alias("venue_count"),
            F.count_distinct("complex_id").alias("complex_count"),
        )
    )
    competitor_stats = (
        tables["competitors"]
        .join(current_standings(tables["competitor_rankings"]), "competitor_id", "left")
        .groupBy(country_code)
        .agg(
            F.count("*").alias("competitor_count"),
            F.count("points").alias("ranked_count"),
            F.sum("points").alias("total_points"),
            F.min("rank_pos").alias("best_rank"),
        )
    )
    fill_cols = [
        "venue_count",
        "complex_count",
        "competitor_count",
        "ranked_count",
        "total_points",
    ]
    return venue_stats.join(competitor_stats, "country_code", "full").fillna(
        0, fill_cols
    )


def _competitor_totals(tables: Tables) -> DataFrame:
    totals = totals_per_competitor(tables["competitor_rankings"])
    return totals.join(tables["competitors"], "competitor_id")
