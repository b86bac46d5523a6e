"""Tests that batch feed loads match the result of applying the documents sequentially."""

import json
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from netcord import Store, open_tables
from netcord.feeds import cascade
from netcord.feeds.loader import FeedLoad, UnreadableDocumentsError, get_ledger_name
from netcord.feeds.mapping import RANKING_FEED
from netcord.operators.ordered import ROWS_PER_BLOCK_SETTING
from netcord.plans import loads
from netcord.plans.feed_audits import batch_load_report
from netcord.plans.rankings import latest_top_points
from netcord.schema import COMPETITIONS, FEED_NAMES, RANKINGS, STORED_TABLES, VENUES
from tests.slow_feeds import read_feeds
from tests.support import assert_rows, fetch_time, to_records, to_tuples, write_table

JOBS_UNDER_TEST = [
    batch_load_report,
    loads.load_all_feeds,
    loads.load_competitions_feed,
    loads.load_complexes_feed,
    loads.load_rankings_feed,
    loads.feed_to_leaderboard,
    loads.resume_stopped_load,
    loads.lookups_after_loads,
]


def with_parent(folder, table, parent_table, key, *columns):
    feeds = read_feeds(folder)
    parents = feeds.tables[parent_table]
    return [
        row
        | {name: parents.get(row[key], {}).get(name) for name in columns}
        | {"source_doc_id": row["doc_id"]}
        for row in feeds.tables[table].values()
    ]


def rankings_with_competitors(folder):
    join_args = (
        "competitor_rankings",
        "competitors",
        "competitor_id",
        "name",
        "country",
    )
    return with_parent(folder, *join_args)


def document(doc_id, *items, day=1):
    return doc_id, fetch_time(day), json.dumps({"items": items})


def test_dry_run_reports_batch_statuses(folder, runs):
    assert_rows(runs[batch_load_report], read_feeds(folder).batches)


def test_load_all_feeds(spark, folder, runs):
    feeds = read_feeds(folder)
    report = runs[loads.load_all_feeds]
    written = open_tables(spark, runs.output(loads.load_all_feeds))
    expected = []
    for name in STORED_TABLES:
        batches = [batch for batch in feeds.batches if batch["table_name"] == name]
        counts = Counter(batch["status"] for batch in batches)
        rows_loaded = sum(
            batch["row_count"] for batch in batches if batch["status"] == "loaded"
        )
        status_counts = [
            counts[status] for status in ("loaded", "rejected", "skipped", "failed")
        ]
        expected.append((name, *status_counts, rows_loaded, len(feeds.tables[name])))
        assert_rows(written[name], feeds.tables[name].values())
    assert_rows(report, expected)


def test_load_competitions_feed(folder, runs):
    join_args = ("competitions", "categories", "category_id", "category_name")
    assert_rows(runs[loads.load_competitions_feed], with_parent(folder, *join_args))


def test_load_complexes_feed(folder, runs):
    join_args = ("venues", "complexes", "complex_id", "complex_name")
    assert_rows(runs[loads.load_complexes_feed], with_parent(folder, *join_args))


def test_load_rankings_feed(folder, runs):
    assert_rows(runs[loads.load_rankings_feed], rankings_with_competitors(folder))


def test_results_are_independent_of_block_size(spark, odd, settings):
    settings({ROWS_PER_BLOCK_SETTING: 20})
    assert_rows(batch_load_report(spark, odd), read_feeds(odd).batches)
    assert_rows(loads.load_rankings_feed(spark, odd), rankings_with_competitors(odd))


@pytest.mark.parametrize("rows_per_block", [10_000, 500])
def test_rejections_cascade_through_long_dependency_chain(
    spark, export, settings, rows_per_block
):
    settings({ROWS_PER_BLOCK_SETTING: rows_per_block})
    chain = [
        document(n, {"id": f"c{n}", "parent_id": f"c{n - 1}"}) for n in range(1000)
    ]
    chain[900] = document(900, {"id": "c900"})
    report = batch_load_report(spark, export(competition_feed=chain))
    loaded_df = report.filter("status = 'loaded'").select("doc_id")
    assert_rows(loaded_df, [(n,) for n in range(900, 1000)])


def test_cascade_replays_each_block_about_twice(spark, export, settings, monkeypatch):
    settings({ROWS_PER_BLOCK_SETTING: 100})
    original_replay = cascade._replay_blocks
    event_counts = Counter()

    def count_and_replay(events_df):
        event_counts[num_blocks] += events_df.count()
        return original_replay(events_df)

    monkeypatch.setattr(cascade, "_replay_blocks", count_and_replay)
    for num_blocks in (4, 12):
        chain = [
            document(n, {"id": f"c{n}", "parent_id": f"c{n - 1}"})
            for n in range(50 * num_blocks)
        ]
        report = batch_load_report(spark, export(competition_feed=chain))
        assert report.filter("status = 'rejected'").count() == len(chain)
        assert event_counts[num_blocks] <= 2 * 100 * num_blocks


def test_lookups_after_two_loads(folder, runs):
    competitions = with_parent(
        folder, "competitions", "categories", "category_id", "category_name"
    )
    rows = rankings_with_competitors(folder)
    latest_date = max(
        (row["ranking_date"] for row in rows if row["ranking_date"]), default="never"
    )
    leader_ids = {
        row["competitor_id"] for row in to_records(runs[loads.feed_to_leaderboard])
    }
    expected = [
        ("category", row["competition_id"], row["competition_name"], None, None)
        for row in competitions
        if row["category_name"] == "ITF Men"
    ]
    for row in read_feeds(folder).tables["venues"].values():
        if row["country_code"] == "CHL":
            expected.append(("country", row["venue_id"], row["venue_name"], None, None))
    for row in rows:
        values = str(row["rank_id"]), row["name"], row["points"], row["ranking_date"]
        if row["ranking_date"] == latest_date:
            expected.append(("latest_week", *values))
        if row["competitor_id"] in leader_ids:
            expected.append(("leader_history", *values))
    assert_rows(runs[loads.lookups_after_loads], expected)


def test_loads_preserve_sort_order_and_partition_pruning(
    spark, folder, empty, runs, capsys
):
    root = runs.output(loads.lookups_after_loads)
    for table in (COMPETITIONS, VENUES, RANKINGS):
        for path in Path(root, table.name).glob("**/part-*.parquet"):
            values = (
                pq.ParquetFile(path)
                .read()[table.layout.sort_by]
                .drop_null()
                .to_pylist()
            )
            assert values == sorted(values)
    latest_top_points(spark, root).explain("formatted")
    pruned = re.search(
        r"PartitionFilters: .*ranking_date#\d+ = Subquery", capsys.readouterr().out
    )
    assert pruned or folder == empty


def test_copied_table_is_unaffected_by_source_changes(spark, export, tmp_path):
    stored_rows = [(1, 1, 0, 0, 0, None, None)]
    source = export(
        competitor_rankings=stored_rows, ranking_feed=[document(1, {"rank": 2})]
    )
    loads.load_all_feeds(spark, source, str(tmp_path))
    replacement_rows = [(2, 9, 0, 0, 0, None, None)]
    write_table(
        Path(source, f"{RANKINGS.name}.parquet"), RANKINGS.name, replacement_rows
    )
    assert_rows(
        Store(spark, tmp_path).read(RANKINGS.name)["rank_id", "rank_pos"],
        [(1, 1), (2, 2)],
    )


def test_unreadable_document_stays_pending_while_others_load(spark, export, tmp_path):
    deeply_nested_doc = (
        2,
        fetch_time(1),
        '{"items": [{"rank": 2}], "extra": ' + "[" * 50_000 + "]" * 50_000 + "}",
    )
    source = export(ranking_feed=[document(1, {"rank": 1}), deeply_nested_doc])
    store = Store(spark, str(tmp_path))
    for _ in range(2):
        with pytest.raises(UnreadableDocumentsError, match=r"\[2\]"):
            FeedLoad(
                store, RANKING_FEED, open_tables(spark, source)["ranking_feed"]
            ).run()
        assert to_tuples(store.read(RANKINGS.name).select("rank_pos")) == [(1,)]


def test_leaderboard_after_loading(folder, runs):
    rows = rankings_with_competitors(folder)
    latest_date = max(
        (row["ranking_date"] for row in rows if row["ranking_date"]), default="never"
    )
    latest_rows = [
        row
        for row in rows
        if row["ranking_date"] == latest_date and row["name"] is not None
    ]
    latest_rows.sort(key=lambda row: (-row["points"], row["rank_id"]))
    expected = [
        row | {"place": place} for place, row in enumerate(latest_rows[:10], start=1)
    ]
    assert_rows(runs[loads.feed_to_leaderboard], expected)


def test_resumed_load_matches_uninterrupted_load(spark, folder, runs):
    tables = read_feeds(folder).tables
    result = runs[loads.resume_stopped_load]
    written = open_tables(spark, runs.output(loads.resume_stopped_load))
    for name in ("competitors", "competitor_rankings"):
        assert_rows(written[name], tables[name].values())

    by_date = defaultdict(list)
    for row in tables["competitor_rankings"].values():
        by_date[row["ranking_date"]].append(row)
    expected = [
        {
            "ranking_date": day,
            "ranking_rows": len(rows),
            "appended_rows": sum(row["doc_id"] is not None for row in rows),
            "competitor_count": len({row["competitor_id"] for row in rows} - {None}),
            "total_points": sum(row["points"] for row in rows),
        }
        for day, rows in by_date.items()
    ]
    assert_rows(result, expected)


def test_uncommitted_writes_are_invisible_to_readers_and_restarted_load(
    spark, export, tmp_path
):
    orphan_doc = document(1, {"rank": 1, "competitor_id": "p1"})
    parent_doc = document(2, {"rank": 2, "competitor": {"id": "p1"}})
    documents_df = open_tables(spark, export(ranking_feed=[orphan_doc, parent_doc]))[
        "ranking_feed"
    ]
    store = Store(spark, str(tmp_path))

    interrupted_load = FeedLoad(store, RANKING_FEED, documents_df)
    assert interrupted_load.check()
    interrupted_load.write_parent()
    interrupted_load.write_child()
    assert not store.exists()

    FeedLoad(store, RANKING_FEED, documents_df).run()
    assert to_tuples(
        store.read("competitor_rankings").select("rank_id", "rank_pos")
    ) == [(1, 2)]
    rejected_df = store.read(get_ledger_name(RANKING_FEED)).filter(
        "status = 'rejected'"
    )
    assert to_tuples(rejected_df.select("table_name", "doc_id")) == [
        ("competitor_rankings", 1)
    ]

    version = store.version()
    assert not FeedLoad(store, RANKING_FEED, documents_df).run()
    assert store.version() == version


def test_late_arriving_document_appends_without_overwriting(spark, export, tmp_path):
    newer_doc = document(
        1, {"rank": 1, "competitor": {"id": "p1", "name": "New"}}, day=9
    )
    late_doc = document(
        2, {"rank": 2, "competitor": {"id": "p1", "name": "Old"}}, day=2
    )
    for documents in ([newer_doc], [newer_doc, late_doc]):
        loads.load_feeds(
            spark, export(ranking_feed=documents), str(tmp_path), [RANKING_FEED]
        )
    tables = open_tables(spark, str(tmp_path))
    assert to_tuples(tables["competitors"].select("name")) == [("New",)]
    assert_rows(
        tables["competitor_rankings"].select("rank_id", "rank_pos"), [(1, 1), (2, 2)]
    )


def test_store_source_skips_already_loaded_documents(spark, export, tmp_path):
    old_doc = document(1, {"rank": 1})
    new_doc = document(2, {"rank": 2})
    loads.load_feeds(
        spark, export(ranking_feed=[old_doc]), str(tmp_path), [RANKING_FEED]
    )
    incoming_tables = open_tables(spark, export(ranking_feed=[old_doc, new_doc]))
    feeds = {name: incoming_tables[name] for name in FEED_NAMES}
    source = open_tables(spark, str(tmp_path)).replacing(**feeds)
    assert to_tuples(batch_load_report(spark, source).select("doc_id")) == [(2,), (2,)]
    loaded_df = loads.load_rankings_feed(spark, source)
    assert_rows(loaded_df.select("rank_id", "rank_pos"), [(1, 1), (2, 2)])


def test_failing_feed_does_not_block_other_feeds(spark, export, tmp_path):
    source = export(complex_feed=[document(1, {"id": "x1"})])
    # Simulate a corrupt Parquet file.
    Path(source, "ranking_feed.parquet").write_text("this file was damaged in transit")
    with pytest.raises(loads.FeedLoadError) as exc_info:
        loads.load_feeds(spark, source, str(tmp_path))
    assert list(exc_info.value.errors) == ["ranking_feed"]
    row_counts = {
        row["table_name"]: row["rows_after"]
        for row in to_records(exc_info.value.report)
    }
    assert row_counts == dict.fromkeys(STORED_TABLES, 0) | {"complexes": 1}


def test_creates_tables_missing_from_source(spark, tmp_path):
    for name in FEED_NAMES:
        write_table(
            tmp_path / f"{name}.parquet", name, [document(1, {"id": "a", "rank": 1})]
        )
    report = loads.load_all_feeds(spark, str(tmp_path))
    loaded_counts = dict.fromkeys(
        ["competitions", "complexes", "competitor_rankings"], 1
    )
    expected = dict.fromkeys(STORED_TABLES, 0) | loaded_counts
    assert_rows(report.select("table_name", "rows_after"), expected.items())


def test_feed_and_store_locations_are_required(spark, empty, tmp_path):
    with pytest.raises(ValueError, match="feed location"):
        loads.load_feeds(spark, "", str(tmp_path))
    with pytest.raises(ValueError, match="store location"):
        loads.load_feeds(spark, empty, "")
    assert not list(tmp_path.iterdir())
