"""Tests for the jobs that merge feed records at the row level."""

import json
from collections import defaultdict
from datetime import date
from itertools import groupby
from operator import itemgetter

import pytest

from netcord import Store
from netcord.operators.ordered import ROWS_PER_BLOCK_SETTING
from netcord.plans import merges
from netcord.schema import COMPETITORS, RANKINGS
from tests.slow_feeds import read_feeds
from tests.support import assert_rows, fetch_time, get_scanned_files, to_tuples

competitor_values = itemgetter(*COMPETITORS.column_names)
competitor_and_date = itemgetter("competitor_id", "ranking_date")

JOBS_UNDER_TEST = [
    merges.upsert_competitors,
    merges.append_rankings,
    merges.merge_rankings_by_date,
    merges.competitor_history,
]


def test_upsert_competitors(folder, runs):
    feeds = read_feeds(folder)
    stored = feeds.stored["competitors"]
    expected = {key: row | {"action": "untouched"} for key, row in stored.items()}
    for row in feeds.valid_rows("competitors"):
        key, action = row["competitor_id"], "inserted"
        if key in stored:
            is_unchanged = competitor_values(row) == competitor_values(stored[key])
            action = "unchanged" if is_unchanged else "updated"
        expected[key] = row | {"action": action}
    assert_rows(runs[merges.upsert_competitors], expected.values())


def test_upsert_is_idempotent(spark, odd, empty, tmp_path):
    first_run = merges.upsert_competitors(spark, odd, str(tmp_path))
    second_run = merges.upsert_competitors(spark, odd, str(tmp_path))
    assert_rows(second_run.drop("action"), to_tuples(first_run.drop("action")))
    assert set(to_tuples(second_run.select("action"))) == {
        ("unchanged",),
        ("untouched",),
    }
    empty_feed_run = merges.upsert_competitors(spark, empty, str(tmp_path))
    assert set(to_tuples(empty_feed_run.select("action"))) == {("untouched",)}


def test_appends_valid_rows_and_quarantines_invalid_rows(spark, folder, runs):
    feeds = read_feeds(folder)
    stored = feeds.stored[RANKINGS.name]
    numbered = enumerate(
        feeds.valid_rows(RANKINGS.name), start=max(stored, default=0) + 1
    )
    appended = [row | {"rank_id": rank_id} for rank_id, row in numbered]
    assert_rows(runs[merges.append_rankings], appended)

    store = Store(spark, runs.output(merges.append_rankings))
    assert_rows(
        store.read(RANKINGS.name, RANKINGS.schema), [*stored.values(), *appended]
    )
    quarantined = [
        row
        | {
            "reason": ", ".join(
                f"{name}: {rule}" for name, rule in row["problems"].items()
            )
        }
        for row in feeds.rows(RANKINGS.name)
        if row["problems"]
    ]
    assert_rows(store.read(merges.QUARANTINE), quarantined)


def test_append_rerun_processes_only_new_documents(spark, export, tmp_path):
    feed = [
        (n, fetch_time(1), json.dumps({"items": [{"rank": n}, {"rank": "?"}]}))
        for n in (1, 2)
    ]
    for documents, expected in ((feed[:1], [(1, 1)]), (feed[:1], []), (feed, [(2, 2)])):
        appended = merges.append_rankings(
            spark, export(ranking_feed=documents), str(tmp_path)
        )
        assert to_tuples(appended.select("rank_id", "rank_pos")) == expected
    store = Store(spark, str(tmp_path))
    assert (
        store.read(RANKINGS.name).count() == store.read(merges.QUARANTINE).count() == 2
    )


def test_merge_by_date(spark, folder, runs):
    feeds = read_feeds(folder)
    stored = [row for _, row in sorted(feeds.stored[RANKINGS.name].items())]
    existing = [row for row in stored if None not in competitor_and_date(row)]
    incoming = [
        row
        for row in feeds.valid_rows(RANKINGS.name)
        if None not in competitor_and_date(row)
    ]
    existing_by_key = {
        competitor_and_date(row): row | {"action": "kept"} for row in existing
    }
    expected = dict(existing_by_key)
    for row in incoming:
        key = competitor_and_date(row)
        expected[key] = row | {
            "action": "replaced" if key in existing_by_key else "inserted"
        }
    assert_rows(runs[merges.merge_rankings_by_date], expected.values())

    excluded = Store(spark, runs.output(merges.merge_rankings_by_date)).read(
        merges.EXCLUDED_RANKINGS
    )
    assert excluded.count() == len(stored) + len(feeds.rows(RANKINGS.name)) - len(
        existing
    ) - len(incoming)


def test_merge_by_date_is_idempotent(spark, odd, empty, tmp_path):
    expected = to_tuples(
        merges.merge_rankings_by_date(spark, odd, str(tmp_path)).drop("action")
    )
    for source, actions in ((odd, {"kept", "replaced"}), (empty, {"kept"})):
        rerun = merges.merge_rankings_by_date(spark, source, str(tmp_path))
        assert_rows(rerun.drop("action"), expected)
        assert {action for (action,) in to_tuples(rerun.select("action"))} == actions


def test_merge_by_date_upserts_new_stored_rows_without_rewriting_other_dates(
    spark, export, tmp_path
):
    old_date = date(2024, 1, 1)
    recent_date = date(2024, 1, 8)
    item = {
        "rank": 1,
        "points": 7,
        "competitor_id": "c",
        "ranking_date": str(recent_date),
    }
    feed = [(1, fetch_time(1), json.dumps({"items": [item]}))]
    stored = [(1, 1, 0, 5, 0, "a", old_date), (2, 1, 0, 10, 0, "a", recent_date)]
    new_rows = [
        (n, 1, 0, 99, 0, key, recent_date) for n, key in enumerate("abc", start=3)
    ]
    store = Store(spark, str(tmp_path))
    old_date_files = []
    for rows in (stored, stored + new_rows):
        source = export(competitor_rankings=rows, ranking_feed=feed)
        merged = merges.merge_rankings_by_date(spark, source, store.root)
        old_date_files.append(
            get_scanned_files(store.read(merges.RANKINGS_BY_DATE).filter("points = 5"))
        )
    assert_rows(
        merged["competitor_id", "points"], [("a", 5), ("a", 99), ("b", 99), ("c", 7)]
    )
    assert_rows(merged, to_tuples(merges.merge_rankings_by_date(spark, source)))
    assert old_date_files[0] == old_date_files[1]


def expected_history(folder):
    feeds = read_feeds(folder)
    rows_by_competitor = defaultdict(list)
    for row in [
        *feeds.stored["competitors"].values(),
        *feeds.valid_rows("competitors"),
    ]:
        rows_by_competitor[row["competitor_id"]].append(row)
    for rows in rows_by_competitor.values():
        versions = [next(group) for _, group in groupby(rows, competitor_values)]
        for version, (row, next_row) in enumerate(
            zip(versions, [*versions[1:], {}]), start=1
        ):
            validity_period = row.get("fetched_at"), next_row.get("fetched_at")
            yield (*competitor_values(row), version, *validity_period, not next_row)


def test_competitor_history(folder, runs):
    assert_rows(runs[merges.competitor_history], expected_history(folder))


@pytest.mark.parametrize("rows_per_block", [2, 25])
def test_competitor_history_across_block_boundaries(
    spark, odd, settings, rows_per_block
):
    settings({ROWS_PER_BLOCK_SETTING: rows_per_block})
    assert_rows(merges.competitor_history(spark, odd), expected_history(odd))
