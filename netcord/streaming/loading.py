"""Stream a feed into its two tables, deferring a batch until its foreign keys resolve.

A batch is one document's rows for one table. Unlike a `FeedLoad` run, which rejects a batch with
an unresolved foreign key, a stream must assume that the referenced row may still arrive. The batch
is therefore buffered in `<table>_waiting`, which makes the result independent of arrival order.
"""

from __future__ import annotations

from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netcord.concurrency import map_concurrently
from netcord.feeds.admission import (
    validate_batches,
    build_feed_batches,
    count_key_references,
    get_valid_batch_rows,
)
from netcord.feeds.cascade import find_blocked_documents
from netcord.feeds.loader import (
    append_numbered,
    create_tables,
    get_ledger_name,
    new_documents,
    upsert_rows,
)
from netcord.feeds.mapping import Feed, TableMapping
from netcord.operators.selection import union_all
from netcord.schema import DOCUMENT_ORDER, SOURCE_ORDER
from netcord.sources.feed_files import read_empty_responses, stream_responses
from netcord.sources.store import Snapshot, Store, Transaction
from netcord.sources.tables import Tables
from netcord.streaming.sink import StoreSink
from netcord.workspace import materialize


def load_live(documents: DataFrame, root: str, feed: Feed) -> DataStreamWriter:
    """Load a stream of feed documents into the store at `root`, each document exactly once.

    Statuses are written to the same ledger as `load_feeds`, so batch and streaming loads can
    alternate. A deferred batch is recorded as 'waiting', then again as 'loaded' once it resolves.
    """
    return _build_stream_writer(documents, root, feed, partial(_load_micro_batch, feed))


def load_live_responses(
    spark: SparkSession,
    input_dir: str,
    root: str,
    feed: Feed,
    max_bytes: int | None = None,
) -> DataStreamWriter:
    """Like `load_live`, but read from a directory of raw responses.

    An empty file triggers a micro-batch but yields no rows, so the handler finds those separately.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        _load_micro_batch(
            feed,
            transaction,
            batch_df.unionByName(
                read_empty_responses(batch_df.sparkSession, input_dir)
            ),
        )

    return _build_stream_writer(
        stream_responses(spark, input_dir, max_bytes), root, feed, process_batch
    )


def get_batch_statuses(snapshot: Snapshot, feed: Feed) -> DataFrame:
    """Return each batch's current status, row count, and number of rows now in the target table."""
    stored_counts = union_all(
        snapshot.read(mapping.name, mapping.table.schema_with_origin)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.lit(mapping.name).alias("table_name"), F.count("*").alias("standing"))
        for mapping in feed.mappings
    )
    return (
        snapshot.read(get_ledger_name(feed))
        .unionByName(stored_counts, allowMissingColumns=True)
        .groupBy("table_name", "doc_id")
        .agg(
            F.expr("IF(any(status = 'loaded'), 'loaded', max(status)) AS status"),
            F.max("row_count").alias("row_count"),
            F.expr("coalesce(sum(standing), 0) AS rows_standing"),
        )
    )


def pending_table_name(mapping: TableMapping) -> str:
    return f"{mapping.name}_waiting"


def _build_stream_writer(
    documents: DataFrame, root: str, feed: Feed, batch_handler
) -> DataStreamWriter:
    with Store(documents.sparkSession, root).transaction() as transaction:
        create_tables(transaction, [feed])
    append_tables = [
        get_ledger_name(feed),
        *(m.name for m in feed.mappings if not m.has_key),
    ]
    return StoreSink(root, get_ledger_name(feed), batch_handler, append_tables).writer(
        documents, {}
    )


def _load_micro_batch(
    feed: Feed, transaction: Transaction, documents: DataFrame
) -> None:
    parent, child = feed.mappings
    ledger_table = get_ledger_name(feed)
    pending_table = pending_table_name(child)
    # Materialize first: deduplicating ids takes several passes, and each would decode every body.
    new_docs = new_documents(
        materialize(documents), Tables.in_snapshot(transaction), ledger_table
    )
    batches = materialize(build_feed_batches(new_docs, feed))
    upsert_rows(transaction, parent.table, get_valid_batch_rows(batches, parent))

    incoming_rows = get_valid_batch_rows(batches, child).select(
        *SOURCE_ORDER, "row_count", *child.column_names
    )
    transaction.create(pending_table, incoming_rows.schema)
    candidate_rows = incoming_rows.unionByName(transaction.read(pending_table))
    blocked_ids = _find_blocked_batches(
        candidate_rows, feed, Tables.in_snapshot(transaction)
    )
    ready_rows = materialize(candidate_rows.join(blocked_ids, "doc_id", "anti"))
    pending_rows = candidate_rows.join(blocked_ids, "doc_id", "semi").hint("rebalance")

    loaded_batches = ready_rows.filter("pos = 0")
    if child.has_key:
        write_child = partial(upsert_rows, transaction, child.table, ready_rows)
    else:
        indexed_rows = ready_rows.withColumn("index", F.col("pos"))
        write_child = partial(
            append_numbered, transaction, child.table, indexed_rows, loaded_batches
        )

    is_valid_child = (F.col("table_name") == child.name) & (F.col("status") == "loaded")
    statuses = validate_batches(batches)
    newly_blocked = statuses.filter(is_valid_child).join(blocked_ids, "doc_id", "semi")
    batch_exprs = [
        f"'{child.name}' AS table_name",
        "false AS is_corrupt",
        "0L AS invalid_rows",
    ]
    ledger_entries = [
        statuses.filter(~is_valid_child),
        newly_blocked.withColumn("status", F.lit("waiting")),
        validate_batches(loaded_batches.selectExpr("*", *batch_exprs)),
    ]
    writes = [
        write_child,
        partial(transaction.replace, pending_table, pending_rows),
        partial(transaction.append, ledger_table, union_all(ledger_entries)),
    ]
    map_concurrently(documents.sparkSession, call, writes)


def _find_blocked_batches(
    child_rows: DataFrame, feed: Feed, tables: Tables
) -> DataFrame:
    """Return the doc_id of each batch referencing a row that is neither stored nor ready to load."""
    parent, child = feed.mappings
    foreign_keys = {
        column.parent_table: column.name for column in child.table.foreign_keys
    }

    def find_unresolved_refs(mapping: TableMapping) -> DataFrame:
        stored_keys = tables[mapping.name].select(F.col(mapping.table.key).alias("key"))
        return count_key_references(child_rows, foreign_keys[mapping.name]).join(
            stored_keys, "key", "anti"
        )

    blocked_ids = materialize(find_unresolved_refs(parent).select("doc_id").distinct())
    if child.name not in foreign_keys:
        return blocked_ids
    provided_keys = child_rows.select(
        *DOCUMENT_ORDER, F.col(child.table.key).alias("key")
    ).distinct()
    required_keys = find_unresolved_refs(child).join(
        provided_keys, provided_keys.columns, "anti"
    )
    return blocked_ids.union(
        find_blocked_documents(
            required_keys, provided_keys.join(blocked_ids, "doc_id", "anti")
        )
    )
