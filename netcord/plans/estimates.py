"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcord.operators.observations import HAS_OBSERVATION_KEY
from netcord.sources.tables import Source, open_tables, get_output_store

# 2^14 registers: at most 16 KiB per sketch, with a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
ROLLING_WINDOW_DAYS = 52 * 7


def approx_ranked_competitors(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the distinct count of known competitors ranked per country and year, with subtotals.

    `scope` is 'country_season', 'country', 'season' or 'all'; ranking_rows is exact.
    """
    tables = open_tables(spark, source)
    sketches = (
        tables["competitor_rankings"]
        .filter(HAS_OBSERVATION_KEY)
        .groupBy("competitor_id", F.year("ranking_date").alias("season"))
        .count()
        .join(tables["competitors"], "competitor_id")
        .groupBy("country", "season")
        .agg(F.sum("count").alias("ranking_rows"), _competitor_sketch())
    )
    scopes = F.lit(["country_season", "country", "season", "all"])
    return (
        sketches.cube("country", "season")
        .agg(
            scopes[F.grouping_id()].alias("scope"),
            F.sum("ranking_rows").alias("ranking_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
                "competitors_estimate"
            ),
        )
        .select("scope", "country", "season", "ranking_rows", "competitors_estimate")
    )


def approx_points_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of points for each ranking date."""
    quantiles = F.percentile_approx("points", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        open_tables(spark, source)["competitor_rankings"]
        .groupBy("ranking_date")
        .agg(F.count("*").alias("ranking_rows"), quantiles.alias("q"))
        .selectExpr(
            "ranking_date", "ranking_rows", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def approx_rolling_competitors(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Estimate distinct competitor counts for each date and its trailing 52-week window.

    One sketch per date is written to the table `date_summaries` in the store at `output`, and the
    estimates are computed from those sketches alone.
    """
    store = get_output_store(spark, output)
    with store.transaction() as transaction:
        rankings = open_tables(spark, source)["competitor_rankings"]
        transaction.replace("date_summaries", build_date_sketches(rankings))
    return compute_rolling_estimates(store.read("date_summaries"))


def build_date_sketches(rankings: DataFrame) -> DataFrame:
    """Aggregate rows that have a competitor and a date into (ranking_date, ranking_rows, sketch)."""
    by_date = rankings.filter(HAS_OBSERVATION_KEY).groupBy("ranking_date")
    return by_date.agg(F.count("*").alias("ranking_rows"), _competitor_sketch())


def compute_rolling_estimates(sketches: DataFrame) -> DataFrame:
    """Compute per-date and trailing-year estimates from the output of `build_date_sketches`.

    Each sketch is replicated to its own 52-week period and the next, so each period can be
    processed as an independent window partition.
    """
    window = (
        Window.partitionBy("period")
        .orderBy("day")
        .rangeBetween(1 - ROLLING_WINDOW_DAYS, 0)
    )
    return (
        sketches.selectExpr(
            "*", "unix_date(ranking_date) AS day", "explode(array(0, 1)) AS ahead"
        )
        .selectExpr("*", f"floor(day / {ROLLING_WINDOW_DAYS}) + ahead AS period")
        .withColumn("year_sketch", F.hll_union_agg("sketch").over(window))
        .filter("ahead = 0")
        .select(
            "ranking_date",
            "ranking_rows",
            F.hll_sketch_estimate("sketch").alias("date_estimate"),
            F.hll_sketch_estimate("year_sketch").alias("year_estimate"),
        )
    )


def _competitor_sketch() -> Column:
    # Ids are hashed first because the sketch would skip the empty string.
    return F.hll_sketch_agg(F.xxhash64("competitor_id"), HLL_LG_CONFIG_K).alias(
        "sketch"
    )
