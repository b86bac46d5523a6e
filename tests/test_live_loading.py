"""Tests that streaming loads produce the same tables regardless of document arrival order."""

import json
import random
from collections import Counter
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from netcord import Store, open_tables
from netcord.cli import main
from netcord.concurrency import map_concurrently
from netcord.feeds.mapping import COMPETITION_FEED, COMPLEX_FEED, RANKING_FEED
from netcord.operators.ordered import ROWS_PER_BLOCK_SETTING
from netcord.schema import RANKINGS, STORED_TABLES
from netcord.streaming import loading, replays
from netcord.workspace import materialize, scratch_scope
from tests.slow_feeds import read_feeds
from tests.support import StreamingJobRunner, assert_rows, fetch_time, to_tuples

JOBS_UNDER_TEST = [replays.stream_landed_feeds]


def document(doc_id, *items):
    return doc_id, fetch_time(1), json.dumps({"items": items})


def collect_statuses(store, feed):
    batches = loading.get_batch_statuses(store.snapshot(), feed)
    return dict(
        to_tuples(
            batches.filter(batches.table_name == feed.child.name)["doc_id", "status"]
        )
    )


def load_in_dependency_order(feeds):
    """Load batches as their foreign keys resolve and return each batch with its final status."""
    known_keys = {(name, key) for name, rows in feeds.stored.items() for key in rows}
    is_valid = [
        bool(batch["rows"]) and not batch["invalid_rows"] for batch in feeds.batches
    ]
    batches = [
        b | {"status": "waiting"} if ok else b for b, ok in zip(feeds.batches, is_valid)
    ]
    while True:
        previous_count = len(known_keys)
        for batch in (batch for batch in batches if batch["status"] == "waiting"):
            table, rows = STORED_TABLES[batch["table_name"]], batch["rows"]
            batch_keys = {(table.name, row.get(table.key)) for row in rows}
            references = {
                (c.parent_table, row[c.name])
                for row in rows
                for c in table.foreign_keys
            }
            if all(key is None for _, key in references - batch_keys - known_keys):
                batch["status"] = "loaded"
                known_keys |= batch_keys
        if len(known_keys) == previous_count:
            return batches


def test_streamed_feeds_match_reference_tables(spark, folder, runs):
    feeds = read_feeds(folder)
    batches = load_in_dependency_order(feeds)
    tables = {name: dict(rows) for name, rows in feeds.stored.items()}
    for batch in (batch for batch in batches if batch["status"] == "loaded"):
        table = STORED_TABLES[batch["table_name"]]
        tables[table.name] |= {
            r.get(table.key, (r["doc_id"], r["pos"])): r for r in batch["rows"]
        }

    retained_counts = Counter(
        (name, row["doc_id"]) for name in tables for row in tables[name].values()
    )
    expected = [
        b | {"rows_standing": retained_counts[b["table_name"], b["doc_id"]]}
        for b in batches
    ]
    assert_rows(runs[replays.stream_landed_feeds], expected)
    written = open_tables(spark, runs.output(replays.stream_landed_feeds))
    for name, rows in tables.items():
        assert_rows(written[name].drop("rank_id"), rows.values())
    assert written[RANKINGS.name].select("rank_id").distinct().count() == len(
        tables[RANKINGS.name]
    )


def test_waiting_batch_loads_exactly_once_when_competitor_arrives(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, "ranking_feed", partial(loading.load_live, feed=RANKING_FEED)
    )
    orphan_doc = document(1, {"rank": 1, "competitor_id": "p1"})
    runner.land(orphan_doc)
    assert collect_statuses(runner.store, RANKING_FEED) == {1: "waiting"}
    runner.land(orphan_doc, document(2, {"rank": 2, "competitor": {"id": "p1"}}))
    runner.forget_last_batch()
    runner.run()
    assert collect_statuses(runner.store, RANKING_FEED) == {1: "loaded", 2: "loaded"}
    assert_rows(
        runner.store.read(RANKINGS.name).select("rank_id", "rank_pos"), [(1, 1), (2, 2)]
    )


@pytest.mark.parametrize("rows_per_block", [10_000, 250])
def test_out_of_order_dependencies_load_but_cyclic_dependencies_wait(
    spark, tmp_path, settings, rows_per_block
):
    settings({ROWS_PER_BLOCK_SETTING: rows_per_block})
    order = sorted(range(300), key=lambda n: random.Random(n).gauss(-n, 2))
    edges = [(f"c{n}", f"c{n - 1}" if n else None) for n in order] + [
        ("a", "b"),
        ("b", "a"),
    ]
    job = partial(loading.load_live, feed=COMPETITION_FEED)
    runner = StreamingJobRunner(spark, tmp_path, "competition_feed", job)
    runner.land(
        *(
            document(n, {"id": key, "parent_id": parent})
            for n, (key, parent) in enumerate(edges)
        )
    )
    expected = dict.fromkeys(range(300), "loaded") | {300: "waiting", 301: "waiting"}
    assert collect_statuses(runner.store, COMPETITION_FEED) == expected


def test_streams_raw_responses_including_empty_files(spark, tmp_path):
    landing = tmp_path / "landing"
    store = Store(spark, str(tmp_path / "store"))
    landing.mkdir()
    stream_args = [
        "stream",
        "load_complex_feed",
        "--landing",
        str(landing),
        "--store",
        store.root,
    ]
    for name, body in {
        "1.json": '{"items": [{"venues": [{"id": "v1"}]}]}',
        "2.json": "",
    }.items():
        (landing / name).write_text(body)
        assert main([*stream_args, "--format", "responses"]) == 0
    assert collect_statuses(store, COMPLEX_FEED) == {1: "loaded", 2: "failed"}


def test_each_document_is_read_once(spark, tmp_path):
    read_count = spark.sparkContext.accumulator(0)
    count_read_udf = F.udf(lambda _: read_count.add(1) or True, "boolean")

    def load_and_count_reads(stream, root):
        return loading.load_live(
            stream.filter(count_read_udf("fetched_at")), root, RANKING_FEED
        )

    runner = StreamingJobRunner(spark, tmp_path, "ranking_feed", load_and_count_reads)
    runner.land(
        document(1, {"rank": 1}), document(2, {"rank": 2, "ranking_date": "soon"})
    )
    assert collect_statuses(runner.store, RANKING_FEED) == {1: "loaded", 2: "rejected"}
    assert read_count.value == 2


def test_scratch_scope_cleans_up_concurrently_materialized_tables(spark):
    with scratch_scope():
        (materialized_df,) = map_concurrently(spark, materialize, [spark.range(1)])
    assert not Path(urlsplit(materialized_df.inputFiles()[0]).path).exists()
