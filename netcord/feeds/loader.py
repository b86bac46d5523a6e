"""Write a feed's accepted batches to a store, loading each document exactly once."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import partial
from operator import call
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netcord.concurrency import map_concurrently
from netcord.feeds.admission import (
    PENDING,
    validate_feed,
    build_feed_batches,
    get_valid_batch_rows,
)
from netcord.feeds.mapping import FEEDS, Feed
from netcord.operators.joins import try_broadcast_keys
from netcord.operators.ordered import assign_range_blocks, with_preceding_sum
from netcord.operators.selection import latest_per_key
from netcord.schema import DOCUMENT_ORDER, RANKINGS, SOURCE_ORDER, TableSpec
from netcord.sources.store import Store, Transaction
from netcord.sources.tables import Tables
from netcord.workspace import materialize

LEDGER_COLUMNS = """
    table_name string, doc_id bigint, fetched_at timestamp, row_count bigint, invalid_rows bigint,
    unknown_references bigint, status string"""


def get_ledger_name(feed: Feed) -> str:
    """Return the name of the table that records the outcome of each batch seen for a feed."""
    return f"{feed.name}_ledger"


def create_tables(transaction: Transaction, feeds: Iterable[Feed]) -> None:
    """Create each feed's parent, child and ledger tables if they do not exist."""
    for feed in feeds:
        for mapping in feed.mappings:
            transaction.create(mapping.name, mapping.table.schema, mapping.table.layout)
        transaction.create(get_ledger_name(feed), StructType.fromDDL(LEDGER_COLUMNS))


def new_documents(documents: DataFrame, tables: Tables, ledger: str) -> DataFrame:
    """Return documents that are missing from the ledger or recorded only as pending.

    Ids are assigned in arrival order, so filtering on the minimum id lets Parquet skip most of a
    large ledger. If the remainder is small enough to broadcast, no document bodies are shuffled.
    """
    if ledger not in tables.names:
        return documents
    recent_entries = tables[ledger].filter(
        F.col("doc_id") >= documents.agg(F.min("doc_id")).scalar()
    )
    processed_ids = recent_entries.filter(F.col("status") != PENDING).select("doc_id")
    broadcast_ids = try_broadcast_keys(processed_ids)
    return documents.join(
        processed_ids if broadcast_ids is None else broadcast_ids, "doc_id", "anti"
    )


def get_pending_feeds(tables: Tables) -> Tables:
    """Return a source's feeds, excluding documents that have already been processed."""
    ledgers = {feed.name: get_ledger_name(feed) for feed in FEEDS}
    return Tables(
        ledgers, lambda name: new_documents(tables[name], tables, ledgers[name])
    )


def upsert_rows(transaction: Transaction, table: TableSpec, rows: DataFrame) -> None:
    """Upsert whole rows by key, keeping the latest in source order regardless of arrival order."""
    deduplicate = partial(latest_per_key, key=[table.key], order=SOURCE_ORDER)
    changes = rows.select(table.schema_with_origin.names)
    transaction.merge(table.name, changes, [table.key], deduplicate)


def append_numbered(
    transaction: Transaction, table: TableSpec, rows: DataFrame, documents: DataFrame
) -> DataFrame:
    """Append rows with sequential surrogate keys in source order, starting after the stored maximum.

    `documents` holds (fetched_at, doc_id, row_count) for the documents to load, and `rows` has a
    zero-based `index` within each document. Only the per-document counts are sorted.
    Returns the rows as written.
    """
    latest_write, max_key = transaction.marks.get(f"greatest {table.key}", (None, None))
    if latest_write != transaction.paths(table.name)[-1:]:
        max_key = _get_max_value(transaction.read(table.name), table.key, default=0)

    blocks, _ = assign_range_blocks(
        documents.select(*DOCUMENT_ORDER, "row_count"), DOCUMENT_ORDER
    )
    offsets = with_preceding_sum(blocks, "rows_before", "row_count", DOCUMENT_ORDER)
    keyed_rows = rows.join(
        offsets.select("doc_id", "rows_before"), "doc_id"
    ).withColumn(table.key, F.col("rows_before") + F.col("index") + (max_key + 1))
    transaction.append(table.name, keyed_rows.select(table.schema_with_origin.names))
    written_rows = transaction.last_append(table.name)
    _record_max_key(
        transaction, table, _get_max_value(written_rows, table.key, default=max_key)
    )
    return written_rows


def _record_max_key(transaction: Transaction, table: TableSpec, key: int) -> None:
    """Cache the maximum key with the latest write path, avoiding a scan until the next write."""
    transaction.marks[f"greatest {table.key}"] = [
        transaction.paths(table.name)[-1:],
        key,
    ]


def _get_max_value(rows: DataFrame, column: str, default: int) -> int:
    return rows.agg(F.coalesce(F.max(column), F.lit(default))).first()[0]


class UnreadableDocumentsError(RuntimeError):
    """Raised when documents are too deeply nested or too large to read.

    Those documents remain pending; the rest of the load is committed.
    """


class FeedLoad:
    """Incremental load of the feed documents not yet recorded in the store's ledger.

    `run` executes the steps in order. Both tables and the ledger are committed atomically, so an
    interrupted run leaves the store unchanged and the next run starts over. A table missing from
    the store is initialized from `base` if it exists there, and is otherwise created empty.
    """

    def __init__(
        self, store: Store, feed: Feed, documents: DataFrame, base: Tables = Tables.of()
    ):
        self.feed = feed
        self.transaction = store.transaction()
        self.documents = documents
        stored_tables = Tables.in_snapshot(self.transaction)
        self._unseen = partial(
            new_documents, tables=stored_tables, ledger=get_ledger_name(feed)
        )
        missing_tables = {
            mapping.name for mapping in feed.mappings
        } - stored_tables.names
        self._uncopied = Tables(missing_tables & base.names, base.__getitem__)
        create_tables(self.transaction, [feed])
        self._batches: DataFrame | None = None
        self._outcomes: DataFrame | None = None

    def run(self) -> bool:
        """Load the new documents and return whether there were any."""
        has_new_documents = self.check()
        unreadable_ids = []
        if has_new_documents:
            *_, unreadable_ids = self._together(
                self.write_parent, self.write_child, self._some_unread
            )
        self.transaction.commit()
        if unreadable_ids:
            raise UnreadableDocumentsError(
                f"{self.feed.name} has unreadable documents: {unreadable_ids}"
            )
        return has_new_documents

    def check(self) -> bool:
        """Validate all new batches before writing them and return whether there are any."""
        copy_steps = [partial(self._copy, m.table) for m in self.feed.mappings]
        return self._together(self._assess, *copy_steps)[0]

    def write_parent(self) -> None:
        parent = self.feed.parent
        upsert_rows(
            self.transaction, parent.table, get_valid_batch_rows(self._batches, parent)
        )

    def write_child(self) -> None:
        child = self.feed.child
        rows = get_valid_batch_rows(self._batches, child)
        outcomes = self._outcomes.filter(F.col("table_name") == child.name)
        if child.has_key:
            rejected_batches = outcomes.filter("unknown_references > 0")
            upsert_rows(
                self.transaction,
                child.table,
                rows.join(rejected_batches, "doc_id", "anti"),
            )
        else:
            indexed_rows = rows.withColumn("index", F.col("pos"))
            accepted_batches = outcomes.filter("status = 'loaded'")
            append_numbered(
                self.transaction, child.table, indexed_rows, accepted_batches
            )

    def _assess(self) -> bool:
        # Scan only the ids first to avoid rereading document bodies from earlier runs.
        min_doc_id = self._unseen(self.documents).agg(F.min("doc_id")).first()[0]
        if min_doc_id is None:
            return False
        documents = self._unseen(self.documents.filter(F.col("doc_id") >= min_doc_id))
        self._batches = materialize(build_feed_batches(documents, self.feed))
        ledger = get_ledger_name(self.feed)
        stored_tables = Tables.in_snapshot(self.transaction)
        outcomes = validate_feed(
            self._batches, self.feed, stored_tables.overlaid(self._uncopied)
        )
        self.transaction.append(ledger, outcomes)
        self._outcomes = self.transaction.last_append(ledger)
        return True

    def _copy(self, table: TableSpec) -> None:
        if table.name in self._uncopied.names:
            rows = self._uncopied[table.name].select(table.column_names)
            self.transaction.append(table.name, rows)
            if table is RANKINGS:
                _record_max_key(
                    self.transaction, table, _get_max_value(rows, table.key, default=0)
                )

    def _some_unread(self) -> list[int]:
        pending_ids = self._outcomes.filter(F.col("status") == PENDING).select("doc_id")
        return sorted({row.doc_id for row in pending_ids.take(20)})

    def _together(self, *steps: Callable[[], Any]) -> list:
        return map_concurrently(self.transaction.store.spark, call, steps)
