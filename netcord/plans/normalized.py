"""Flatten the feeds into rows, before any validation or merge.

Documents are deduplicated and corrupt ones are skipped. Invalid rows and duplicate keys are kept,
each identified by its doc_id and its pos within the document.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from netcord.concurrency import map_concurrently
from netcord.feeds import mapping
from netcord.feeds.items import extract_items
from netcord.feeds.rows import feed_rows
from netcord.functions.json_values import count_object_keys
from netcord.operators.selection import union_all
from netcord.sources.tables import Source, Tables, open_tables


def union_feeds(
    tables: Tables, read_feed: Callable[[DataFrame, mapping.Feed], DataFrame]
) -> DataFrame:
    """Call `read_feed(documents, feed)` concurrently for the three feeds and union the results."""
    spark = tables[mapping.RANKING_FEED.name].sparkSession
    return union_all(
        map_concurrently(
            spark, lambda feed: read_feed(tables[feed.name], feed), mapping.FEEDS
        )
    )


def read_all_items(tables: Tables) -> DataFrame:
    """Read the raw items for all six tables from the three feeds."""
    return union_feeds(
        tables, lambda documents, feed: extract_items(documents, *feed.mappings)
    )


def flatten_feed_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return each item as a JSON string, with its target table and top-level source list."""
    return read_all_items(open_tables(spark, source)).selectExpr(
        "table_name",
        "doc_id",
        "pos",
        "source_list",
        f"{count_object_keys('item')} AS field_count",
        "to_json(item) AS item_json",
    )


def normalize_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Extract categories from the competitions feed as typed rows."""
    return _extract_typed_rows(
        open_tables(spark, source)["competition_feed"], mapping.CATEGORY_MAPPING
    )


def normalize_competitions(spark: SparkSession, source: Source) -> DataFrame:
    """Extract competitions as typed rows: those nested in categories, then the top-level ones."""
    return _extract_typed_rows(
        open_tables(spark, source)["competition_feed"], mapping.COMPETITION_MAPPING
    )


def normalize_complexes(spark: SparkSession, source: Source) -> DataFrame:
    """Extract complexes from the complexes feed as typed rows."""
    return _extract_typed_rows(
        open_tables(spark, source)["complex_feed"], mapping.COMPLEX_MAPPING
    )


def normalize_venues(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the venues nested in each complex as typed rows."""
    return _extract_typed_rows(
        open_tables(spark, source)["complex_feed"], mapping.VENUE_MAPPING
    )


def normalize_competitors(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the competitors embedded in ranking items as typed rows."""
    return _extract_typed_rows(
        open_tables(spark, source)["ranking_feed"], mapping.COMPETITOR_MAPPING
    )


def normalize_rankings(spark: SparkSession, source: Source) -> DataFrame:
    """Extract typed ranking rows; `unreadable_values` counts malformed values, not missing ones."""
    malformed_count = (
        "size(filter(problems, p -> p.rule = 'unreadable')) AS unreadable_values"
    )
    return _extract_typed_rows(
        open_tables(spark, source)["ranking_feed"],
        mapping.RANKING_MAPPING,
        malformed_count,
    )


def _extract_typed_rows(
    documents: DataFrame, table_mapping: mapping.TableMapping, *extra: str
) -> DataFrame:
    return feed_rows(documents, table_mapping).selectExpr(
        "doc_id", "pos", *table_mapping.column_names, *extra
    )
