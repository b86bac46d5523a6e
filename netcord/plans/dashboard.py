"""Dashboard-specific datasets. The other dashboard pages use the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.plans.rankings import top_ranked_competitors
from netcord.plans.venues import venue_count_by_country
from netcord.sources.tables import Source, open_tables


def total_competitors(spark: SparkSession, source: Source) -> DataFrame:
    """Return the competitor count as a single row."""
    return open_tables(spark, source)["competitors"].agg(
        F.count("*").alias("total_competitors")
    )


def countries_represented(spark: SparkSession, source: Source) -> DataFrame:
    """Return the exact distinct count of competitors' raw country names as a single row."""
    competitors = open_tables(spark, source)["competitors"]
    return competitors.agg(F.count_distinct("country").alias("countries_represented"))


def highest_points(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum points as a single row, including rankings without a competitor."""
    rankings = open_tables(spark, source)["competitor_rankings"]
    return rankings.agg(F.max("points").alias("max_points"))


def dashboard_overview(spark: SparkSession, source: Source) -> DataFrame:
    """Return the competitor count, country count and maximum points as a single row."""
    tables = open_tables(spark, source)
    return total_competitors(spark, tables).withColumns(
        {
            "countries_represented": countries_represented(spark, tables).scalar(),
            "max_points": highest_points(spark, tables).scalar(),
        }
    )


def venues_by_country_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return the (country_name, venues) series for the venues bar chart."""
    return venue_count_by_country(spark, source).withColumnRenamed(
        "venues_in_country", "venues"
    )


def top_ranked_summary(
    spark: SparkSession, source: Source, max_rank: int = 5
) -> DataFrame:
    """Return name, rank and points for every ranking of `max_rank` or better, best first."""
    return top_ranked_competitors(spark, source, max_rank).drop("competitor_id")
