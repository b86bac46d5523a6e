"""Reports on the competition catalogue. String comparisons are exact unless noted otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.functions.text import lower_and_trim
from netcord.schema import COMPETITIONS
from netcord.sources.tables import Source, Tables, open_tables, run_sql

COMPETITIONS_BY_NAME_AND_GENDER = """
    SELECT category_name, count(*) AS competition_count, count(DISTINCT parent_id) AS parent_count
    FROM competitions LEFT JOIN categories USING (category_id)
    WHERE contains(competition_name, :fragment) AND gender = :gender
    GROUP BY category_name"""


def competitions_with_category(spark: SparkSession, source: Source) -> DataFrame:
    """Return each competition with its category name, null if the category is unset or unknown."""
    tables = open_tables(spark, source)
    joined_df = _with_category_name(tables["competitions"], tables)
    return joined_df.select(
        "competition_id", "competition_name", "type", "gender", "category_name"
    )


def competition_count_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count competitions per category name, grouping unset or unknown categories under null."""
    return _count_by_category(open_tables(spark, source), "competition_count")


def competitions_of_type(
    spark: SparkSession, source: Source, type: str = "doubles"
) -> DataFrame:
    """Filter competitions by type, ignoring case but not whitespace or accents."""
    competitions = open_tables(spark, source)["competitions"]
    return competitions.filter(F.lower("type") == F.lower(F.lit(type)))


def competitions_in_category(
    spark: SparkSession, source: Source, name: str = "ITF Men"
) -> DataFrame:
    """Return the competitions in any category with the given name."""
    tables = open_tables(spark, source)
    matching_categories = tables["categories"].filter(F.col("category_name") == name)
    matched_df = tables["competitions"].join(matching_categories, "category_id", "semi")
    return matched_df.select(COMPETITIONS.column_names)


def parent_child_competitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return direct parent-child competition pairs, sorted by parent name and then child name."""
    competitions = open_tables(spark, source)["competitions"]
    parents = competitions.selectExpr(
        "competition_id AS parent_id", "competition_name parent_name"
    )
    children = competitions.selectExpr(
        "parent_id", "competition_id AS child_id", "competition_name AS child_name"
    )
    # A unique final sort key avoids skew by letting rows with equal names span several tasks.
    return parents.join(children, "parent_id").orderBy(
        "parent_name", "child_name", "child_id"
    )


def type_distribution_by_category(spark: SparkSession, source: Source) -> DataFrame:
    """Count competitions by category name and raw type, most frequent type first per category."""
    counts = _count_by_category(open_tables(spark, source), "count_by_type", "type")
    return counts.orderBy("category_name", F.desc("count_by_type"), "type")


def top_level_competitions(spark: SparkSession, source: Source) -> DataFrame:
    """Return competitions with a null parent_id. An empty or unknown parent_id does not qualify."""
    return open_tables(spark, source)["competitions"].filter("parent_id IS NULL")


def competition_mix_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up competition counts by category, gender and type.

    `level` is the number of dimensions a row is grouped by. Gender and type are lower-cased and
    trimmed so that their variants are grouped together.
    """
    tables = open_tables(spark, source)
    partial_counts = (
        tables["competitions"]
        .groupBy("category_id", "gender", "type")
        .agg(F.count("*").alias("total"), F.count("parent_id").alias("with_parent"))
        .withColumns(
            {"gender": lower_and_trim("gender"), "type": lower_and_trim("type")}
        )
    )
    dimensions = ["category_name", "gender", "type"]
    return (
        _with_category_name(partial_counts, tables)
        .rollup(dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("total").alias("competition_count"),
            (F.sum("total") - F.sum("with_parent")).alias("top_level_count"),
        )
        .select("level", *dimensions, "competition_count", "top_level_count")
    )


def run_parameterized_sql(
    spark: SparkSession, source: Source, fragment: str = "Men's", gender: str = "men"
) -> DataFrame:
    """Count competitions and distinct parents per category, filtered by name substring and gender.

    The report is a SQL statement with bound parameters, executed through `run_sql`.
    """
    parameters = {"fragment": fragment, "gender": gender}
    return run_sql(spark, source, COMPETITIONS_BY_NAME_AND_GENDER, parameters)


def _with_category_name(rows: DataFrame, tables: Tables) -> DataFrame:
    return rows.join(tables["categories"], "category_id", "left")


def _count_by_category(tables: Tables, count_col: str, *extra_cols: str) -> DataFrame:
    """Count competitions per category name, pre-aggregating by id to avoid a skewed join."""
    counts_by_id = tables["competitions"].groupBy("category_id", *extra_cols).count()
    by_name = _with_category_name(counts_by_id, tables).groupBy(
        "category_name", *extra_cols
    )
    return by_name.agg(F.sum("count").alias(count_col))
