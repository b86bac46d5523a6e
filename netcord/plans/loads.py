"""Jobs that load feeds in atomic batches, where a batch is one document's rows for one table.

`load_feeds` updates a store in place. The other jobs do not modify their source: they load its
feeds into a copy of its tables in the store at `output`. The outcome of every batch is written to
that store's `<feed>_ledger` table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcord.concurrency import map_concurrently
from netcord.feeds.admission import STATUSES
from netcord.feeds.loader import (
    FeedLoad,
    create_tables,
    get_ledger_name,
    get_pending_feeds,
)
from netcord.feeds.mapping import (
    COMPETITION_FEED,
    COMPLEX_FEED,
    FEEDS,
    RANKING_FEED,
    Feed,
)
from netcord.operators.joins import join_lookup
from netcord.operators.observations import get_latest_rankings
from netcord.operators.selection import union_all
from netcord.plans.competitions import competitions_in_category
from netcord.plans.rankings import get_current_leaders
from netcord.schema import RANKINGS, STORED_TABLES
from netcord.sources.store import Snapshot, Store
from netcord.sources.tables import (
    Source,
    Tables,
    open_tables,
    get_output_store,
    working_copy,
)

logger = logging.getLogger(__name__)


class FeedLoadError(RuntimeError):
    """Some feeds could not be read or written. The others were loaded, as `report` shows."""

    def __init__(self, errors: dict[str, Exception], report: DataFrame):
        super().__init__(f"Could not load {', '.join(errors)}")
        self.errors = errors
        self.report = report


def load_feeds(
    spark: SparkSession,
    feed_source: Source,
    store_root: str,
    feeds: Sequence[Feed] = FEEDS,
) -> DataFrame:
    """Incrementally load new documents into a store and return the `build_load_report` result.

    Missing tables are created. The feeds load concurrently and commit independently, so one failure
    does not stop the others; FeedLoadError is raised once all have finished.
    """
    if not feed_source:
        raise ValueError("The feed location is not set")
    return _load_and_report(
        Store(spark, store_root), open_tables(spark, feed_source), feeds
    )


def build_load_report(snapshot: Snapshot, feeds: Sequence[Feed] = FEEDS) -> DataFrame:
    """Report each table's cumulative batch counts by status, rows loaded and current row count."""
    row_counts = union_all(
        snapshot.read(table.name).selectExpr(
            f"'{table.name}' AS table_name", "count(*) AS size"
        )
        for feed in feeds
        for table in feed.mappings
    )
    return (
        union_all(snapshot.read(get_ledger_name(feed)) for feed in feeds)
        .unionByName(row_counts, allowMissingColumns=True)
        .groupBy("table_name")
        .agg(
            *(
                F.expr(f"count_if(status = '{status}') AS batches_{status}")
                for status in STATUSES
            ),
            F.expr("sum(IF(status = 'loaded', row_count, 0)) AS rows_loaded"),
            F.max("size").alias("rows_after"),
        )
        .orderBy("table_name")
    )


def load_all_feeds(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Run the full ingestion: merge the three feeds into the six tables and report on each table."""
    tables = open_tables(spark, source)
    return _load_and_report(
        get_output_store(spark, output), get_pending_feeds(tables), FEEDS, tables
    )


def lookups_after_loads(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_run_before: str = "2025-02-17",
    category: str = "ITF Men",
    code: str = "CHL",
) -> DataFrame:
    """Load the feeds in two runs, then execute the four lookups the store layout is optimised for.

    The first run loads documents fetched before `first_run_before` (UTC). The lookups are a
    category's competitions, a country's venues, the latest week's rankings, and the ranking history
    of that week's leaders.
    """
    base = open_tables(spark, source)
    store = get_output_store(spark, output)
    feeds = get_pending_feeds(base)
    first_run = Tables(
        feeds.names, lambda name: _filter_fetched_before(feeds[name], first_run_before)
    )
    for documents in (first_run, feeds):
        _load_concurrently(store, documents, FEEDS, base)

    tables = Tables.in_snapshot(store.snapshot())
    rankings = tables[RANKINGS.name]
    names = tables["competitors"].select("competitor_id", "name")
    leaders = get_current_leaders(tables, k=10).select("competitor_id")
    latest = get_latest_rankings(rankings)
    history = rankings.join(leaders, "competitor_id", "semi")
    ranking_exprs = ["string(rank_id)", "name", "points", "ranking_date"]
    null_exprs = ["int(NULL)", "date(NULL)"]
    lookups = {
        "category": competitions_in_category(spark, tables, category).selectExpr(
            "competition_id", "competition_name", *null_exprs
        ),
        "country": tables["venues"]
        .filter(F.col("country_code") == code)
        .selectExpr("venue_id", "venue_name", *null_exprs),
        "latest_week": latest.join(names, "competitor_id", "left").selectExpr(
            ranking_exprs
        ),
        "leader_history": history.join(names, "competitor_id").selectExpr(
            ranking_exprs
        ),
    }
    return union_all(
        df.select(F.lit(name), "*").toDF(
            "lookup", "row_key", "name", "points", "ranking_date"
        )
        for name, df in lookups.items()
    )


def load_competitions_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load categories and competitions; return each competition with its category and document."""
    snapshot = _load_into_copy(spark, source, COMPETITION_FEED, output)
    return _read_child_table(
        snapshot, COMPETITION_FEED, "category_name", "doc_id AS source_doc_id"
    )


def load_complexes_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load complexes and venues; return each venue with its complex and source document."""
    snapshot = _load_into_copy(spark, source, COMPLEX_FEED, output)
    return _read_child_table(
        snapshot, COMPLEX_FEED, "complex_name", "doc_id AS source_doc_id"
    )


def load_rankings_feed(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert competitors and append rankings; return each ranking with its name and country."""
    snapshot = _load_into_copy(spark, source, RANKING_FEED, output)
    return _read_child_table(snapshot, RANKING_FEED, "name", "country")


def feed_to_leaderboard(
    spark: SparkSession, source: Source, output: str | None = None, k: int = 10
) -> DataFrame:
    """Load the rankings feed, then return the current week's top `k` by points, with positions."""
    snapshot = _load_into_copy(spark, source, RANKING_FEED, output)
    place = F.row_number().over(Window.orderBy(F.desc("points"), "rank_id"))
    leaders = get_current_leaders(Tables.in_snapshot(snapshot), k)
    return leaders.select(
        place.alias("place"), "competitor_id", "name", "points", "ranking_date"
    )


def resume_stopped_load(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_run_before: str = "2025-02-17",
) -> DataFrame:
    """Simulate recovery from an interrupted load of the rankings feed.

    The first run loads documents fetched before `first_run_before` (UTC). The second is interrupted
    after writing competitors, the third restarts from the persisted state, and the last is a no-op.
    Returns totals per ranking date, which match those of a single uninterrupted load.
    """
    tables = open_tables(spark, source)
    store = get_output_store(spark, output)
    documents = get_pending_feeds(tables)[RANKING_FEED.name]

    FeedLoad(
        store, RANKING_FEED, _filter_fetched_before(documents, first_run_before), tables
    ).run()
    interrupted_load = FeedLoad(store, RANKING_FEED, documents)
    if interrupted_load.check():
        interrupted_load.write_parent()
    FeedLoad(store, RANKING_FEED, documents).run()
    FeedLoad(store, RANKING_FEED, documents).run()

    return (
        store.read(RANKINGS.name, RANKINGS.schema_with_origin)
        .groupBy("ranking_date")
        .agg(
            F.count("*").alias("ranking_rows"),
            F.count("doc_id").alias("appended_rows"),
            F.count_distinct("competitor_id").alias("competitor_count"),
            F.sum("points").alias("total_points"),
        )
    )


def _filter_fetched_before(documents: DataFrame, cutoff_date: str) -> DataFrame:
    cutoff = datetime.fromisoformat(cutoff_date).replace(tzinfo=timezone.utc)
    return documents.filter(F.col("fetched_at") < cutoff)


def _load_and_report(
    store: Store, documents: Tables, feeds: Sequence[Feed], base: Tables = Tables.of()
) -> DataFrame:
    _load_concurrently(store, documents, feeds, base)
    return build_load_report(store.snapshot(), feeds)


def _load_concurrently(
    store: Store, documents: Tables, feeds: Sequence[Feed], base: Tables
) -> None:
    def try_load_feed(feed: Feed) -> Exception | None:
        try:
            found_new = FeedLoad(store, feed, documents[feed.name], base).run()
        except Exception as error:
            logger.exception("Loading %s failed", feed.name)
            return error
        logger.info(
            "%s: %s", feed.name, "loaded new documents" if found_new else "nothing new"
        )
        return None

    results = zip(feeds, map_concurrently(store.spark, try_load_feed, feeds))
    errors = {feed.name: error for feed, error in results if error}
    # Ensure all tables exist, even for feeds that failed or were not requested.
    working_copy(
        base, [STORED_TABLES[name] for name in STORED_TABLES.keys() & base.names], store
    )
    with store.transaction() as transaction:
        create_tables(transaction, FEEDS)
    if errors:
        report = build_load_report(store.snapshot(), feeds)
        raise FeedLoadError(errors, report) from next(iter(errors.values()))


def _load_into_copy(
    spark: SparkSession, source: Source, feed: Feed, output: str | None
) -> Snapshot:
    tables = open_tables(spark, source)
    store = get_output_store(spark, output)
    FeedLoad(store, feed, get_pending_feeds(tables)[feed.name], tables).run()
    return store.snapshot()


def _read_child_table(snapshot: Snapshot, feed: Feed, *extra_exprs: str) -> DataFrame:
    """Read the feed's child table, adding the requested lineage or parent columns."""
    parent = feed.parent.table
    child = feed.child.table
    child_df = snapshot.read(child.name, child.schema_with_origin)
    parent_cols = [name for name in parent.value_names if name in extra_exprs]
    parent_df = snapshot.read(parent.name, parent.schema).select(
        parent.key, *parent_cols
    )
    return join_lookup(child_df, parent_df, parent.key).selectExpr(
        *child.column_names, *extra_exprs
    )
