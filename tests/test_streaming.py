"""Tests that streaming jobs converge to the batch result regardless of arrival order or restarts."""

import json
from collections import Counter, defaultdict
from datetime import date
from functools import partial

import pytest

from netcord import Store, open_tables
from netcord.feeds.mapping import RANKING_FEED
from netcord.streaming import feeds, rankings, replays, sink
from tests.slow_feeds import read_feeds
from tests.support import StreamingJobRunner, assert_rows, fetch_time, to_tuples

WEEK_1 = date(2025, 1, 6)
WEEK_2 = date(2025, 1, 13)
WEEK_3 = date(2025, 1, 20)

JOBS_UNDER_TEST = [
    replays.stream_append_rankings,
    replays.stream_upsert_venues,
    replays.stream_feed_health,
    replays.stream_weekly_leaders,
]


def make_ranking_document(doc_id, day, **points_by_competitor):
    items = [
        {"rank": 1, "points": points, "competitor_id": key, "ranking_date": str(WEEK_1)}
        for key, points in points_by_competitor.items()
    ]
    return doc_id, fetch_time(day), json.dumps({"rankings": items})


def test_stream_appends_rankings_and_records_rejected_documents(spark, folder, runs):
    batches = [
        b
        for b in read_feeds(folder).batches
        if b["table_name"] == "competitor_rankings"
    ]
    expected = [
        row for batch in batches if not batch["invalid_rows"] for row in batch["rows"]
    ]
    assert_rows(runs[replays.stream_append_rankings], expected)

    store = Store(spark, runs.output(replays.stream_append_rankings))
    ledger = store.read(feeds.RANKING_LINES_LEDGER)
    rejected = ledger.filter("status IN ('failed', 'rejected')").select("doc_id")
    assert_rows(
        rejected,
        [batch for batch in batches if batch["corrupt"] or batch["invalid_rows"]],
    )


def test_stream_upsert_venues(folder, runs):
    reference = read_feeds(folder)
    venues = reference.stored["venues"] | {
        row["venue_id"]: row for row in reference.valid_rows("venues")
    }
    expected = [row | {"source_doc_id": row["doc_id"]} for row in venues.values()]
    assert_rows(runs[replays.stream_upsert_venues], expected)


def test_stream_feed_health(folder, runs):
    daily_counts = defaultdict(Counter)
    for parent, child in read_feeds(folder).documents():
        row_count = parent["row_count"] + child["row_count"]
        daily_counts[parent["feed"], parent["fetched_at"].date()].update(
            document_count=1,
            corrupt_documents=int(parent["corrupt"]),
            empty_documents=int(not parent["corrupt"] and not row_count),
            feed_rows=row_count,
            invalid_rows=parent["invalid_rows"] + child["invalid_rows"],
        )
    expected = [
        {"feed": feed, "fetch_day": day, **counts}
        for (feed, day), counts in daily_counts.items()
    ]
    assert_rows(runs[replays.stream_feed_health], expected)


def test_stream_weekly_leaders(folder, runs):
    standings = defaultdict(dict)
    for row in read_feeds(folder).valid_rows("competitor_rankings"):
        if row["ranking_date"] and row["competitor_id"] is not None:
            standings[row["ranking_date"]][row["competitor_id"]] = row
    expected = []
    for rows in standings.values():
        ordered = sorted(
            rows.values(), key=lambda row: (-row["points"], row["competitor_id"])
        )
        expected += [
            row | {"place": place} for place, row in enumerate(ordered[:10], start=1)
        ]
    assert_rows(runs[replays.stream_weekly_leaders], expected)


def test_correction_promotes_competitor_from_outside_top_k(spark, tmp_path):
    job = StreamingJobRunner(
        spark, tmp_path, "ranking_feed", partial(feeds.track_weekly_leaders, k=1)
    )

    def read_leaders():
        return to_tuples(
            job.store.read(feeds.WEEKLY_LEADERS).select("competitor_id", "points")
        )

    job.land(make_ranking_document(1, day=5, a=900, b=50))
    assert read_leaders() == [("a", 900)]
    job.land(make_ranking_document(2, day=6, a=9))
    assert read_leaders() == [("b", 50)]
    job.land(make_ranking_document(3, day=1, a=999))
    assert read_leaders() == [("b", 50)]


def test_standings_handle_late_data_and_corrections(spark, tmp_path):
    job = StreamingJobRunner(
        spark, tmp_path, "competitor_rankings", rankings.track_current_standings
    )

    def read_standings():
        df = job.store.read(rankings.CURRENT_STANDINGS)
        return to_tuples(
            df.select("ranking_date", "rank_pos", "previous_date", "places_gained")
        )

    job.land((5, 10, 0, 0, 0, "a", WEEK_3))
    assert read_standings() == [(WEEK_3, 10, None, None)]
    job.land((6, 30, 0, 0, 0, "a", WEEK_1), (7, 20, 0, 0, 0, "a", WEEK_2))
    assert read_standings() == [(WEEK_3, 10, WEEK_2, 10)]
    job.land((8, 25, 0, 0, 0, "a", WEEK_2), (1, 99, 0, 0, 0, "a", WEEK_3))
    assert read_standings() == [(WEEK_3, 10, WEEK_2, 15)]


@pytest.mark.parametrize(
    "start",
    [feeds.append_ranking_lines, partial(feeds.monitor_health, feed=RANKING_FEED)],
)
def test_batch_replay_is_idempotent(spark, tmp_path, start):
    job = StreamingJobRunner(spark, tmp_path, "ranking_feed", start)
    job.land(make_ranking_document(1, day=5, a=900))
    version = job.store.version()
    job.forget_last_batch()
    job.run()
    assert job.store.version() == version


def test_state_is_preserved_after_batch_replay(spark, export, tmp_path):
    tables = open_tables(spark, export(competitors=[("a", "", "Chile", "", "")]))
    start = partial(rankings.track_country_figures, competitors=tables["competitors"])
    job = StreamingJobRunner(spark, tmp_path, "competitor_rankings", start)
    job.land((1, 1, 0, 10, 0, "a", WEEK_2))
    job.forget_last_batch()
    job.land((2, 1, 0, 5, 0, "a", WEEK_1))
    assert to_tuples(job.store.read(rankings.COUNTRY_METRICS)) == [
        ("Chile", 2, 15, 7.5, 10, WEEK_2)
    ]


def test_micro_batch_joins_only_its_own_aggregates(
    spark, export, tmp_path, monkeypatch
):
    original_totals = rankings.totals_per_competitor
    row_counts = []

    def totals_spy(batch_df):
        row_counts.append(original_totals(batch_df).count())
        return original_totals(batch_df)

    monkeypatch.setattr(rankings, "totals_per_competitor", totals_spy)
    tables = open_tables(
        spark, export(competitors=[(key, "", "Chile", "", "") for key in "abc"])
    )
    start = partial(rankings.track_country_figures, competitors=tables["competitors"])
    job = StreamingJobRunner(spark, tmp_path, "competitor_rankings", start)
    job.land(*((n, 1, 0, 10, 0, key, WEEK_1) for n, key in enumerate("abc")))
    job.land((3, 1, 0, 2, 0, "a", WEEK_2))
    assert row_counts == [3, 1]
    assert to_tuples(job.store.read(rankings.COUNTRY_METRICS)) == [
        ("Chile", 4, 32, 8.0, 10, WEEK_2)
    ]


def test_redelivered_document_is_deduplicated_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "BATCHES_PER_COMPACTION", 2)
    job = StreamingJobRunner(
        spark, tmp_path, "ranking_feed", feeds.append_ranking_lines
    )
    for doc_id in (1, 2, 1):
        job.land(make_ranking_document(doc_id, day=5, a=900))
    assert_rows(job.store.read(feeds.RANKING_LINES).select("doc_id"), [(1,), (2,)])
    assert len(job.store.snapshot().paths(feeds.RANKING_LINES_LEDGER)) == 2


def test_second_replay_into_same_store_raises(spark, odd, tmp_path):
    replays.stream_country_analysis(spark, odd, str(tmp_path))
    with pytest.raises(ValueError, match="already written country_figures"):
        replays.stream_country_analysis(spark, odd, str(tmp_path))
