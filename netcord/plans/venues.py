"""Venue and complex reports. String comparisons are exact unless a report states otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.functions.text import fold_case_and_accents
from netcord.schema import VENUES
from netcord.sources.tables import Source, open_tables, with_name_collation

_LOCATION_COLUMNS = ["venue_id", "venue_name", "city_name", "country_name"]


def venue_directory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each venue with its location, complex name (null if none) and time zone."""
    tables = open_tables(spark, source)
    joined_df = tables["venues"].join(tables["complexes"], "complex_id", "left")
    return joined_df.select(*_LOCATION_COLUMNS, "complex_name", "timezone")


def venues_with_complex(spark: SparkSession, source: Source) -> DataFrame:
    """Return each venue with its location and complex name (null if unset or unmatched)."""
    return venue_directory(spark, source).drop("timezone")


def venue_timezones(spark: SparkSession, source: Source) -> DataFrame:
    """Return each venue with its location and stored time zone."""
    return open_tables(spark, source)["venues"].select(*_LOCATION_COLUMNS, "timezone")


def venue_count_by_complex(spark: SparkSession, source: Source) -> DataFrame:
    """Count venues per complex name, grouping venues with no matching complex under null."""
    tables = open_tables(spark, source)
    counts_df = tables["venues"].groupBy("complex_id").count()
    grouped = counts_df.join(tables["complexes"], "complex_id", "left").groupBy(
        "complex_name"
    )
    return grouped.agg(F.sum("count").alias("venue_count"))


def multi_venue_complexes(
    spark: SparkSession, source: Source, more_than: int = 1
) -> DataFrame:
    """Return complex names with over `more_than` venues, combining complexes that share a name."""
    df = venue_count_by_complex(spark, source).withColumnRenamed(
        "venue_count", "venues_count"
    )
    return df.filter(
        F.col("complex_name").isNotNull() & (F.col("venues_count") > more_than)
    )


def venue_count_by_country(spark: SparkSession, source: Source) -> DataFrame:
    """Count venues per country name, sorted by descending count."""
    grouped = open_tables(spark, source)["venues"].groupBy("country_name")
    counts_df = grouped.agg(F.count("*").alias("venues_in_country"))
    return counts_df.orderBy(F.desc("venues_in_country"), "country_name")


def venues_in_country(
    spark: SparkSession, source: Source, name: str = "Chile", code: str = "CHL"
) -> DataFrame:
    """Return venues matching the country name or code, which may refer to different countries."""
    venues_df = open_tables(spark, source)["venues"]
    return venues_df.filter(
        (F.col("country_name") == name) | (F.col("country_code") == code)
    )


def venues_in_country_any_spelling(
    spark: SparkSession, source: Source, name: str = "Chile", code: str = "CHL"
) -> DataFrame:
    """Like `venues_in_country`, but case- and accent-insensitive. Whitespace is significant."""
    name_matches = fold_case_and_accents("country_name") == fold_case_and_accents(
        F.lit(name)
    )
    code_matches = fold_case_and_accents("country_code") == fold_case_and_accents(
        F.lit(code)
    )
    return open_tables(spark, source)["venues"].filter(name_matches | code_matches)


def venues_in_complex(
    spark: SparkSession, source: Source, name: str = "Nacional"
) -> DataFrame:
    """Return the venues of all complexes with the given name."""
    tables = open_tables(spark, source)
    complexes_df = tables["complexes"].filter(F.col("complex_name") == name)
    return (
        tables["venues"]
        .join(complexes_df, "complex_id", "semi")
        .select(VENUES.column_names)
    )


def venues_in_complex_any_spelling(
    spark: SparkSession, source: Source, name: str = "Nacional"
) -> DataFrame:
    """Like `venues_in_complex`, but using a case- and accent-insensitive collation for names."""
    tables = open_tables(spark, source)
    collated_tables = tables.replacing(
        complexes=with_name_collation(tables)["complexes"]
    )
    return venues_in_complex(spark, collated_tables, name)
