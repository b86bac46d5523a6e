"""Streaming jobs over feed documents.

Each job takes a stream and a store root and returns an unstarted writer. Documents can arrive weeks
late or be redelivered at any time, so no job sets a watermark. State is persisted in the store's
tables, and results are independent of arrival order and micro-batch size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from netcord.concurrency import map_concurrently
from netcord.feeds.admission import (
    validate_batches,
    build_batch_rows,
    build_feed_batches,
    get_valid_batch_rows,
)
from netcord.feeds.loader import LEDGER_COLUMNS, new_documents, upsert_rows
from netcord.feeds.mapping import RANKING_MAPPING, VENUE_MAPPING, Feed
from netcord.feeds.rows import valid_rows
from netcord.functions.dates import to_utc_date
from netcord.operators.observations import HAS_OBSERVATION_KEY
from netcord.operators.selection import latest_per_key, top_k_per_group
from netcord.schema import SOURCE_ORDER, VENUES
from netcord.sources.store import Store, Transaction
from netcord.sources.tables import Tables
from netcord.streaming.sink import StoreSink
from netcord.workspace import materialize, materialize_and_measure

RANKING_LINES = "ranking_lines"
RANKING_LINES_LEDGER = "ranking_lines_ledger"
WEEKLY_STANDINGS = "weekly_standings"
WEEKLY_LEADERS = "weekly_leaders"

_LINE_SCHEMA = """
    doc_id bigint, pos int, rank_pos int, movement int, points int, competitions_played int,
    competitor_id string, ranking_date date"""
_HEALTH_SCHEMA = """
    feed string, fetch_day date, document_count bigint, corrupt_documents bigint,
    empty_documents bigint, feed_rows bigint, invalid_rows bigint"""
_LEADER_SCHEMA = (
    "ranking_date date, place int, competitor_id string, points int, rank_pos int"
)


def append_ranking_lines(documents: DataFrame, root: str) -> DataStreamWriter:
    """Append each document's rows to `ranking_lines` exactly once, if all of them are valid.

    Every document's status is recorded in `ranking_lines_ledger`, even if corrupt or rejected.
    """

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_docs_df = new_documents(
            batch_df, Tables.in_snapshot(transaction), RANKING_LINES_LEDGER
        )
        df = materialize(build_batch_rows(new_docs_df, RANKING_MAPPING))
        valid_df = get_valid_batch_rows(df, RANKING_MAPPING).select(
            transaction.schema(RANKING_LINES).names
        )
        appends = [
            (RANKING_LINES, valid_df),
            (RANKING_LINES_LEDGER, validate_batches(df)),
        ]
        map_concurrently(
            batch_df.sparkSession, lambda args: transaction.append(*args), appends
        )

    schemas = {RANKING_LINES: _LINE_SCHEMA, RANKING_LINES_LEDGER: LEDGER_COLUMNS}
    sink = StoreSink(root, RANKING_LINES, process_batch, appends_to=list(schemas))
    return sink.writer(documents, schemas)


def upsert_venues(documents: DataFrame, root: str) -> DataStreamWriter:
    """Upsert valid venue rows into `venues`. Late-arriving documents never overwrite newer data."""

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        upsert_rows(
            transaction, VENUES, materialize(valid_rows(batch_df, VENUE_MAPPING))
        )

    with Store(documents.sparkSession, root).transaction() as transaction:
        transaction.create(VENUES.name, VENUES.schema, VENUES.layout)
    return StoreSink(root, VENUES.name, process_batch).writer(documents, {})


def health_table_name(feed: Feed) -> str:
    return f"{feed.name}_health"


def monitor_health(documents: DataFrame, root: str, feed: Feed) -> DataStreamWriter:
    """Count a feed's documents, failures and invalid rows per UTC fetch date in `<feed>_health`."""
    health_table = health_table_name(feed)
    ledger = f"{health_table}_ledger"

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        new_docs_df = new_documents(batch_df, Tables.in_snapshot(transaction), ledger)
        transaction.append(
            ledger, validate_batches(build_feed_batches(new_docs_df, feed))
        )
        results_df = transaction.last_append(ledger)
        metrics_df = transaction.read(health_table).unionByName(
            _compute_document_health(results_df, feed)
        )
        sum_exprs = [F.sum(name).alias(name) for name in metrics_df.columns[2:]]
        transaction.replace(
            health_table, metrics_df.groupBy("feed", "fetch_day").agg(*sum_exprs)
        )

    schemas = {health_table: _HEALTH_SCHEMA, ledger: LEDGER_COLUMNS}
    return StoreSink(root, health_table, process_batch, appends_to=[ledger]).writer(
        documents, schemas
    )


def _compute_document_health(results_df: DataFrame, feed: Feed) -> DataFrame:
    """Compute health metrics for each document from the validation results of its two batches."""
    return (
        results_df.groupBy("doc_id", to_utc_date("fetched_at").alias("fetch_day"))
        .agg(
            F.lit(feed.name).alias("feed"),
            F.lit(1).alias("document_count"),
            F.expr("int(every(status = 'failed')) AS corrupt_documents"),
            F.expr("int(every(status = 'skipped')) AS empty_documents"),
            F.sum("row_count").alias("feed_rows"),
            F.sum("invalid_rows").alias("invalid_rows"),
        )
        .drop("doc_id")
    )


def track_weekly_leaders(
    documents: DataFrame, root: str, k: int = 10
) -> DataStreamWriter:
    """Maintain the top `k` competitors by points for each ranking date in `weekly_leaders`.

    A correction can lower a leader's points and move any competitor into the top `k`, so
    `weekly_standings` keeps the latest record for every competitor and date. Only the dates in the
    current micro-batch are re-ranked.
    """
    key = ["ranking_date", "competitor_id"]
    deduplicate = partial(latest_per_key, key=key, order=SOURCE_ORDER)

    def process_batch(transaction: Transaction, batch_df: DataFrame) -> None:
        valid_df = valid_rows(batch_df, RANKING_MAPPING).filter(HAS_OBSERVATION_KEY)
        updates_df, date_range = materialize_and_measure(
            valid_df.select(*key, "points", "rank_pos", *SOURCE_ORDER),
            first=F.min(F.unix_date("ranking_date")),
            last=F.max(F.unix_date("ranking_date")),
        )
        transaction.merge(WEEKLY_STANDINGS, updates_df, key, deduplicate)
        # Literal date bounds enable predicate pushdown, which skips files outside the range.
        bounds = (F.date_from_unix_date(F.lit(day)) for day in date_range.values())
        dates_df = updates_df.select("ranking_date").distinct()
        standings_df = transaction.read(WEEKLY_STANDINGS).filter(
            F.col("ranking_date").between(*bounds)
        )
        standings_df = standings_df.join(dates_df, "ranking_date", "semi")
        top_k_df = top_k_per_group(
            standings_df, ["ranking_date"], [F.desc("points"), "competitor_id"], k
        )
        unchanged_df = transaction.read(WEEKLY_LEADERS).join(
            dates_df, "ranking_date", "anti"
        )
        transaction.replace(
            WEEKLY_LEADERS,
            unchanged_df.unionByName(top_k_df.select(unchanged_df.columns)),
        )

    sink = StoreSink(root, WEEKLY_LEADERS, process_batch)
    return sink.writer(documents, {WEEKLY_LEADERS: _LEADER_SCHEMA})
