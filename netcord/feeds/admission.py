"""Validate feed batches before loading. A batch is one document's rows for one table.

The result is equivalent to applying documents sequentially in source order, parent table first: an
entire batch is rejected if any row is invalid or references a key that would not exist immediately
after the batch. Keys are never deleted, so knowing when each key first appears is enough to
validate all documents at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.feeds.cascade import find_unresolved_references
from netcord.feeds.items import HEADER_COLUMNS
from netcord.feeds.mapping import Feed, TableMapping
from netcord.feeds.rows import extract_table_rows
from netcord.operators.selection import union_all
from netcord.schema import DOCUMENT_ORDER
from netcord.sources.tables import Tables

STATUSES = ("loaded", "rejected", "skipped", "failed")
# Status of a possibly valid document that is too deeply nested or large to read. Retried every run.
PENDING = "pending"

_STATUS_EXPR = f"""
    CASE WHEN is_corrupt IS NULL THEN '{PENDING}'
         WHEN is_corrupt THEN 'failed'
         WHEN row_count = 0 THEN 'skipped'
         WHEN invalid_rows > 0 OR unknown_references > 0 THEN 'rejected'
         ELSE 'loaded' END"""


def build_batch_rows(documents: DataFrame, *mappings: TableMapping) -> DataFrame:
    """Extract feed rows for the given tables, each with its batch's row_count and invalid_rows.

    An empty batch is represented by a single row with a null pos.
    """
    count_columns = ["row_count", "invalid_rows"]
    entry_columns = dict.fromkeys(
        f"entry.{name}" for m in mappings for name in m.column_names
    )
    return (
        extract_table_rows(documents, *mappings, keep_unreadable=True, explained=False)
        .selectExpr("*", "bigint(size(entries)) AS row_count")
        .selectExpr(
            *HEADER_COLUMNS, *count_columns, "posexplode_outer(entries) AS (pos, entry)"
        )
        .selectExpr(*HEADER_COLUMNS, "pos", *entry_columns, *count_columns)
    )


def build_feed_batches(documents: DataFrame, feed: Feed) -> DataFrame:
    """Build the batch rows for both tables of a feed. Materialize them before validating."""
    return build_batch_rows(documents, *feed.mappings)


def get_valid_batch_rows(batches: DataFrame, mapping: TableMapping) -> DataFrame:
    """Return a table's rows from batches that contain no invalid rows."""
    return _filter_table_rows(batches, mapping).filter("invalid_rows = 0")


def validate_batches(
    batches: DataFrame, unresolved_counts: DataFrame | None = None
) -> DataFrame:
    """Return one validation outcome per batch.

    To include foreign key checks, pass `unresolved_counts` with columns
    (table_name, doc_id, unknown_references).

    Output columns: table_name, doc_id, fetched_at, row_count, invalid_rows, unknown_references,
    status.
    """
    outcomes = batches.filter("coalesce(pos, 0) = 0")
    if unresolved_counts is None:
        outcomes = outcomes.selectExpr("*", "0L AS unknown_references")
    else:
        outcomes = outcomes.join(unresolved_counts, ["table_name", "doc_id"], "left")
    return outcomes.fillna({"unknown_references": 0}).selectExpr(
        "table_name",
        "doc_id",
        "fetched_at",
        "row_count",
        "invalid_rows",
        "unknown_references",
        f"{_STATUS_EXPR} AS status",
    )


def validate_feed(batches: DataFrame, feed: Feed, stored_tables: Tables) -> DataFrame:
    """Validate `build_feed_batches` output, checking foreign keys against `stored_tables`."""
    parent, child = feed.mappings
    child_rows = _filter_table_rows(batches, child)
    foreign_keys = {
        column.parent_table: column.name for column in child.table.foreign_keys
    }

    parent_keys = _get_known_keys(
        stored_tables[parent.name],
        get_valid_batch_rows(batches, parent),
        parent.table.key,
    )
    parent_exists = F.expr(
        "key = known_key AND (since IS NULL OR since <= struct(fetched_at, doc_id))"
    )
    unresolved_dfs = [
        count_key_references(child_rows, foreign_keys[parent.name]).join(
            parent_keys, parent_exists, "anti"
        )
    ]

    if child.name in foreign_keys:
        key = F.col(child.table.key).alias("key")
        references = (
            count_key_references(child_rows, foreign_keys[child.name])
            .join(
                child_rows.select(*DOCUMENT_ORDER, key),
                [*DOCUMENT_ORDER, "key"],
                "anti",
            )
            .join(stored_tables[child.name].select(key), "key", "anti")
        )
        candidate_rows = get_valid_batch_rows(batches, child).join(
            unresolved_dfs[0], "doc_id", "anti"
        )
        unresolved_dfs.append(
            find_unresolved_references(
                references, candidate_rows.select(*DOCUMENT_ORDER, key).distinct()
            )
        )

    unresolved_counts = (
        union_all(df.select("doc_id", "uses") for df in unresolved_dfs)
        .groupBy("doc_id")
        .agg(
            F.lit(child.name).alias("table_name"),
            F.sum("uses").alias("unknown_references"),
        )
    )
    return validate_batches(batches, unresolved_counts)


def _filter_table_rows(batches: DataFrame, mapping: TableMapping) -> DataFrame:
    return batches.filter(
        (F.col("table_name") == mapping.name) & F.col("pos").isNotNull()
    )


def count_key_references(rows: DataFrame, foreign_key: str) -> DataFrame:
    """Count references per document and key, returning (fetched_at, doc_id, key, uses)."""
    referencing_rows = rows.filter(F.col(foreign_key).isNotNull())
    grouped = referencing_rows.groupBy(*DOCUMENT_ORDER, F.col(foreign_key).alias("key"))
    return grouped.agg(F.count("*").alias("uses"))


def _get_known_keys(stored_rows: DataFrame, new_rows: DataFrame, key: str) -> DataFrame:
    """Return (known_key, since): the first document to load each key, or null for stored keys."""
    known_key = F.col(key).alias("known_key")
    first_seen = new_rows.groupBy(known_key).agg(
        F.min(F.struct(*DOCUMENT_ORDER)).alias("since")
    )
    return first_seen.unionByName(
        stored_rows.select(known_key), allowMissingColumns=True
    )
