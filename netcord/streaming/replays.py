"""Replay a stored table through each streaming job, e.g. for a backfill or pre-deployment check.

The table is landed in batches. After each one, the job resumes from its checkpoint, processes the
new data and stops, so a replay also exercises restarts. The job writes to the store at `output`,
which must not contain an earlier run of the same job, and the final table is returned.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from netcord.concurrency import map_concurrently
from netcord.feeds.loader import get_ledger_name, get_pending_feeds
from netcord.feeds.mapping import FEEDS, Feed
from netcord.operators.selection import union_all
from netcord.schema import VENUES
from netcord.sources.tables import Source, open_tables, get_output_store, working_copy
from netcord.streaming import feeds, loading, rankings
from netcord.streaming.landing import land_in_batches
from netcord.streaming.sink import get_last_batch_id

NUM_REPLAY_BATCHES = 3

StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def replay(
    df: DataFrame,
    job: StreamingJob,
    table: str,
    root: str | None = None,
    as_json: bool = False,
) -> DataFrame:
    """Stream `df` through `job(stream, root)` and return the job's output `table`."""
    spark = df.sparkSession
    store = get_output_store(spark, root)
    if get_last_batch_id(store.snapshot(), table) >= 0:
        raise ValueError(f"A stream has already written {table} in {store.root}")
    for stream in land_in_batches(df, NUM_REPLAY_BATCHES, as_json):
        job(stream, store.root).trigger(availableNow=True).start().awaitTermination()
    return store.read(table)


def stream_landed_feeds(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Land the feeds as JSON and load them into a copy of the six tables, one stream per feed.

    A batch is deferred until its foreign keys resolve. Returns each batch's status, row count,
    and number of rows now in the target table.
    """
    tables = open_tables(spark, source)
    store = get_output_store(spark, output)

    def replay_feed(feed: Feed) -> DataFrame:
        working_copy(tables, [mapping.table for mapping in feed.mappings], store)
        job = partial(loading.load_live, feed=feed)
        replay(
            get_pending_feeds(tables)[feed.name],
            job,
            get_ledger_name(feed),
            store.root,
            as_json=True,
        )
        return loading.get_batch_statuses(store.snapshot(), feed)

    return union_all(map_concurrently(spark, replay_feed, FEEDS))


def stream_append_rankings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Append the lines of each fully valid ranking document exactly once, even if redelivered."""
    documents = open_tables(spark, source)["ranking_feed"]
    return replay(documents, feeds.append_ranking_lines, feeds.RANKING_LINES, output)


def stream_upsert_venues(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert the complexes feed into a copy of the venues, recording each row's source document."""
    tables = open_tables(spark, source)
    store = working_copy(tables, [VENUES], get_output_store(spark, output))
    replay(tables["complex_feed"], feeds.upsert_venues, VENUES.name, store.root)
    venues = store.read(VENUES.name, VENUES.schema_with_origin)
    return venues.selectExpr(*VENUES.column_names, "doc_id AS source_doc_id")


def stream_feed_health(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Count documents, failures and invalid rows by feed and fetch date, one stream per feed."""
    tables = open_tables(spark, source)
    root = get_output_store(spark, output).root

    def monitor_feed(feed: Feed) -> DataFrame:
        job = partial(feeds.monitor_health, feed=feed)
        return replay(tables[feed.name], job, feeds.health_table_name(feed), root)

    return union_all(map_concurrently(spark, monitor_feed, FEEDS))


def stream_weekly_leaders(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the top ten scores per date in the rankings feed, updated as corrections arrive."""
    documents = open_tables(spark, source)["ranking_feed"]
    return replay(documents, feeds.track_weekly_leaders, feeds.WEEKLY_LEADERS, output)


def stream_country_analysis(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each country's ranking row count, total, mean and max points, and latest date."""
    tables = open_tables(spark, source)
    job = partial(rankings.track_country_figures, competitors=tables["competitors"])
    return replay(tables["competitor_rankings"], job, rankings.COUNTRY_METRICS, output)


def stream_current_standings(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return each competitor's latest standing and rank change, after late rows and corrections."""
    rankings_df = open_tables(spark, source)["competitor_rankings"]
    standings = replay(
        rankings_df,
        rankings.track_current_standings,
        rankings.CURRENT_STANDINGS,
        output,
    )
    return standings.drop("rank_id", "previous_rank_id")
