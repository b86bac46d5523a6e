"""Feed profiling, data quality checks and load dry runs. No tables are modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.concurrency import map_concurrently
from netcord.feeds.admission import validate_feed, build_feed_batches
from netcord.feeds.items import count_items, deduplicate_documents
from netcord.feeds.loader import get_pending_feeds
from netcord.feeds.mapping import (
    COMPETITION_FEED,
    COMPLEX_FEED,
    FEEDS,
    VENUE_MAPPING,
    Feed,
)
from netcord.feeds.rows import feed_rows, valid_rows
from netcord.functions.dates import to_utc_date
from netcord.functions.json_values import json_type, members
from netcord.operators.selection import latest_per_key, union_all
from netcord.plans.normalized import read_all_items, union_feeds
from netcord.schema import DOCUMENT_ORDER, SOURCE_ORDER, VENUES
from netcord.sources.feed_files import read_bundles, write_jsonl
from netcord.sources.tables import Source, open_tables
from netcord.workspace import materialize, new_temp_path

_ITEM_KEY_COLUMNS = ["table_name", "doc_id", "pos"]


def read_feed_files(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the feeds as JSONL to `<output>/<feed>`, read them back and describe each document."""
    tables = open_tables(spark, source)
    landing_dir = output or new_temp_path(spark, "landing")

    def write_and_describe(feed: Feed) -> DataFrame:
        feed_dir = f"{landing_dir}/{feed.name}"
        write_jsonl(tables[feed.name], feed_dir)
        return describe_documents(read_bundles(spark, feed_dir), feed)

    return union_all(map_concurrently(spark, write_and_describe, FEEDS))


def describe_documents(documents: DataFrame, feed: Feed) -> DataFrame:
    """Return each document's size, row count per table and status ('ok', 'empty' or 'corrupt')."""
    return count_items(deduplicate_documents(documents), feed).selectExpr(
        f"'{feed.name}' AS feed",
        "doc_id",
        "coalesce(octet_length(body), 0L) AS body_bytes",
        "parent_rows",
        "child_rows",
        """CASE WHEN is_corrupt THEN 'corrupt'
                WHEN parent_rows + child_rows = 0 THEN 'empty'
                ELSE 'ok' END AS status""",
    )


def refetched_documents(spark: SparkSession, source: Source) -> DataFrame:
    """Find bodies duplicated across doc_ids in a feed, whose rows would be loaded more than once.

    `repeated_rows` counts the parent and child rows of all fetches after the first. Bodies are
    compared by their SHA-256 digest, so that only digests are shuffled.
    """

    def hash_documents(documents: DataFrame, feed: Feed) -> DataFrame:
        return count_items(documents, feed).selectExpr(
            f"'{feed.name}' AS feed",
            *DOCUMENT_ORDER,
            "unhex(sha2(body, 256)) AS digest",
            "parent_rows + child_rows AS feed_rows",
        )

    return (
        union_feeds(open_tables(spark, source), hash_documents)
        .distinct()
        .groupBy("feed", "digest")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.count("*").alias("fetches"),
            to_utc_date(F.min("fetched_at")).alias("first_day"),
            to_utc_date(F.max("fetched_at")).alias("last_day"),
            F.expr("sum(feed_rows) - max(feed_rows) AS repeated_rows"),
        )
        .filter("repeated_rows > 0")
        .drop("digest")
    )


def feed_field_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile item fields by JSON type, with first and last seen dates, to detect schema drift."""
    return (
        read_all_items(open_tables(spark, source))
        .selectExpr(
            "table_name", "fetched_at", f"explode({members('item')}) AS (field, value)"
        )
        .groupBy("table_name", "field", F.expr(json_type("value")).alias("json_type"))
        .agg(
            F.count("*").alias("item_count"),
            to_utc_date(F.min("fetched_at")).alias("first_day"),
            to_utc_date(F.max("fetched_at")).alias("last_day"),
        )
    )


def check_feed_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Report every feed value that is 'unreadable', 'missing' or 'too_long' for its target column."""
    tables = open_tables(spark, source)
    problems_df = union_feeds(
        tables,
        lambda documents, feed: feed_rows(documents, *feed.mappings).select(
            *_ITEM_KEY_COLUMNS, "problems"
        ),
    )
    return problems_df.selectExpr(*_ITEM_KEY_COLUMNS, "inline(problems)")


def batch_load_report(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the load, reporting the status and any failure reason per new document and table."""
    tables = open_tables(spark, source)

    def validate_pending_batches(feed: Feed) -> DataFrame:
        batches = materialize(
            build_feed_batches(get_pending_feeds(tables)[feed.name], feed)
        )
        return validate_feed(batches, feed, tables).drop("fetched_at")

    return union_all(map_concurrently(spark, validate_pending_batches, FEEDS))


def recover_nested_references(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each nested item's foreign key with the id of its enclosing category or complex.

    The load only uses the item's own foreign key. `outcome` is 'recovered' if only the container
    has an id, 'conflict' if the two differ, 'unknown' if both are null, and otherwise 'stated'.
    """
    tables = open_tables(spark, source)
    nested_items = union_all(
        feed_rows(tables[feed.name], feed.child)
        .filter("is_nested")
        .selectExpr(
            "table_name",
            "doc_id",
            "pos",
            f"{feed.child.table.key} AS item_id",
            f"{feed.parent.table.key} AS stated_id",
            "container_id",
        )
        for feed in (COMPETITION_FEED, COMPLEX_FEED)
    )
    return nested_items.selectExpr(
        "*",
        "coalesce(stated_id, container_id) AS resolved_id",
        """CASE WHEN stated_id IS NULL THEN IF(container_id IS NULL, 'unknown', 'recovered')
                WHEN stated_id != container_id THEN 'conflict'
                ELSE 'stated' END AS outcome""",
    )


def venue_change_log(spark: SparkSession, source: Source) -> DataFrame:
    """Return a column-level diff between each stored venue and its latest valid feed row.

    `erases` flags a populated value that would be overwritten by null, '' or a placeholder.
    """
    tables = open_tables(spark, source)
    incoming_df = valid_rows(tables["complex_feed"], VENUE_MAPPING)
    latest_df = latest_per_key(incoming_df, [VENUES.key], SOURCE_ORDER)
    diff_structs = ", ".join(
        f"""struct('{column.name}' AS column_name, stored.{column.name} AS old_value,
            latest.{column.name} AS new_value, '{column.placeholder}' AS placeholder)"""
        for column in VENUES.columns[1:]
    )
    is_blank = "coalesce({}, '') IN ('', placeholder)".format
    return (
        tables["venues"]
        .alias("stored")
        .join(latest_df.alias("latest"), "venue_id")
        .selectExpr("venue_id", f"inline(array({diff_structs}))", "doc_id")
        .filter("NOT old_value <=> new_value")
        .withColumn(
            "erases", F.expr(f"{is_blank('new_value')} AND NOT {is_blank('old_value')}")
        )
        .drop("placeholder")
    )
