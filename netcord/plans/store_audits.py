"""Integrity and data quality checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.operators.observations import (
    HAS_OBSERVATION_KEY,
    OBSERVATION_KEY,
    competitor_history_window,
    career_observations,
)
from netcord.operators.profile import profile_columns, rows_where
from netcord.operators.selection import union_all
from netcord.schema import (
    RANKING_METRICS,
    RANKINGS,
    STORED_TABLES,
    UNKNOWN_COUNTRY_CODE,
    ColumnSpec,
    TableSpec,
)
from netcord.sources.tables import Source, open_tables


def check_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return every foreign key violation in the stored tables. Null foreign keys are allowed."""
    tables = open_tables(spark, source)

    def find_violations(table: TableSpec, column: ColumnSpec) -> DataFrame:
        parent = STORED_TABLES[column.parent_table]
        parent_keys = tables[parent.name].select(F.col(parent.key).alias(column.name))
        return (
            tables[table.name]
            .filter(F.col(column.name).isNotNull())
            .join(parent_keys, column.name, "anti")
            .selectExpr(
                f"'{table.name}' AS table_name",
                f"'{column.name}' AS column_name",
                f"CAST({table.key} AS STRING) AS row_key",
                f"{column.name} AS missing_value",
            )
        )

    return union_all(
        find_violations(table, column)
        for table in STORED_TABLES.values()
        for column in table.foreign_keys
    )


def store_quality_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile non-ranking tables by column: null, default, padded and distinct counts, max length."""
    tables = open_tables(spark, source)
    specs = [table for table in STORED_TABLES.values() if table is not RANKINGS]
    value = F.col("value")
    is_country_code = F.col("column_name") == "country_code"
    is_default = value == F.when(is_country_code, UNKNOWN_COUNTRY_CODE).otherwise("")
    metrics = [
        rows_where(is_default).alias("default_count"),
        rows_where(value != F.trim(value)).alias("padded_count"),
        F.count(value).alias("distinct_values"),
        F.max(F.char_length(value)).alias("longest"),
    ]
    return profile_columns({table.name: tables[table.name] for table in specs}, metrics)


def repeated_ranking_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count ranking rows per date that duplicate or are superseded by a competitor's current row.

    Identical rows are aggregated first to avoid joining each row back to its group's current row.
    """
    variant_counts = (
        open_tables(spark, source)["competitor_rankings"]
        .filter(HAS_OBSERVATION_KEY)
        .groupBy(*OBSERVATION_KEY, *RANKING_METRICS)
        .agg(F.count("*").alias("copies"), F.max("rank_id").alias("rank_id"))
    )
    stats_per_key = variant_counts.groupBy(OBSERVATION_KEY).agg(
        F.sum("copies").alias("all_rows"),
        F.max_by("copies", "rank_id").alias("current_copies"),
        F.expr("sum(copies * points) - max_by(points, rank_id) AS surplus_points"),
    )
    return stats_per_key.groupBy("ranking_date").agg(
        F.sum("all_rows").alias("ranking_rows"),
        F.count("*").alias("competitor_count"),
        F.expr("sum(current_copies - 1) AS repeated_rows"),
        F.expr("sum(all_rows - current_copies) AS superseded_rows"),
        F.sum("surplus_points").alias("surplus_points"),
    )


def points_spikes(spark: SparkSession, source: Source, factor: int = 10) -> DataFrame:
    """Find observations with over `factor` times the points of both the previous and next one.

    These outliers are almost certainly typos, but they top every report sorted by points. A
    competitor's first and latest observations are compared with their only adjacent observation.
    """
    return (
        career_observations(open_tables(spark, source)["competitor_rankings"])
        .select(
            "rank_id",
            *OBSERVATION_KEY,
            "points",
            F.lag("points").over(competitor_history_window()).alias("points_before"),
            F.lead("points").over(competitor_history_window()).alias("points_after"),
        )
        .dropna(how="all", subset=["points_before", "points_after"])
        .filter(
            F.col("points") / factor
            > F.greatest("points_before", "points_after", F.lit(1))
        )
    )


def country_code_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find venue and competitor country codes that differ from their country's most frequent code.

    'UNK' is reported like any other code but is never chosen as `usual_code`, so the result can
    also be used as a list of corrections. Rows without a country name are excluded.
    """
    tables = open_tables(spark, source)
    code_counts = (
        tables["competitors"]
        .select("country", "country_code")
        .union(tables["venues"].select("country_name", "country_code"))
        .filter("country != ''")
        .groupBy("country", "country_code")
        .agg(F.count("*").alias("row_count"))
    )
    known_codes = code_counts.filter(F.col("country_code") != UNKNOWN_COUNTRY_CODE)
    most_frequent_code = F.min_by(
        "country_code", F.struct(-F.col("row_count"), "country_code")
    )
    canonical_codes = known_codes.groupBy("country").agg(
        most_frequent_code.alias("usual_code")
    )
    return code_counts.join(canonical_codes, "country").filter(
        "country_code != usual_code"
    )
