"""Round-trip tests for tables and documents in every supported storage format."""

import os
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from netcord import open_tables
from netcord.feeds.mapping import COMPLEX_FEED
from netcord.plans import publishing
from netcord.plans.feed_audits import describe_documents
from netcord.schema import CATEGORIES, COMPETITIONS, RANKINGS, VENUES
from netcord.sources.editions import PREVIOUS_VERSIONS_DIR
from netcord.sources.feed_files import read_bundles, read_responses, write_jsonl
from netcord.sql_definitions import load_sql_definitions
from tests.support import (
    assert_rows,
    fetch_time,
    query_duckdb,
    read_table,
    to_records,
    to_tuples,
)


def test_jsonl_round_trip_preserves_bodies_and_timestamps(spark, odd, export, tmp_path):
    edge_case = (
        9999,
        datetime(2025, 3, 1, 2, 3, 4, 567891, timezone.utc),
        "\x00\r ﻿\\",
    )
    documents = [tuple(row.values()) for row in read_table(odd, "ranking_feed")] + [
        edge_case
    ]
    write_jsonl(
        open_tables(spark, export(ranking_feed=documents))["ranking_feed"],
        str(tmp_path),
    )
    expected = [
        (doc_id, fetched_at, body or "") for doc_id, fetched_at, body in documents
    ]
    assert_rows(read_bundles(spark, str(tmp_path)), expected)


def test_reads_one_response_per_file(spark, tmp_path):
    # Synthetic test input: a multiline response, an error page and an invalid encoding.
    files = {
        "1.json": b'{\n"items": [{}]\n}',
        "later/20.json": b"<html>",
        "3.json": b'{"\xe9": 1}',
    }
    for name, content in (
        files | {"later/4.json": b"", "_SUCCESS": b"", "5.txt": b""}
    ).items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_bytes(content)
        os.utime(tmp_path / name, (0, fetch_time(3).timestamp()))
    documents = read_responses(spark, str(tmp_path))
    assert {row["fetched_at"] for row in to_records(documents)} == {fetch_time(3)}
    statuses = describe_documents(documents, COMPLEX_FEED).select("doc_id", "status")
    assert_rows(statuses, [(1, "ok"), (20, "corrupt"), (3, "corrupt"), (4, "corrupt")])

    (tmp_path / "notes.json").write_text("{}")
    with pytest.raises(PySparkException, match="notes.json"):
        read_responses(spark, str(tmp_path)).collect()


def test_published_reports_match_sql_definitions(spark, folder, odd, tmp_path):
    publishing.publish_analysis_reports(spark, odd, str(tmp_path))
    summary = publishing.publish_analysis_reports(spark, folder, str(tmp_path))
    expected_summary = []
    for name in publishing.ANALYSIS_REPORTS:
        expected = query_duckdb(folder, load_sql_definitions()[name])
        assert_rows(spark.read.parquet(f"{tmp_path}/{name}"), to_tuples(expected))
        expected_summary.append(
            (name, expected.num_rows, ",".join(expected.column_names))
        )
    assert len(expected_summary) == 20
    assert_rows(summary, expected_summary)


def test_refresh_replaces_dashboard_and_archives_previous_version(
    spark, odd, empty, tmp_path
):
    for source in (odd, empty):
        metrics = publishing.refresh_dashboard(spark, source, str(tmp_path))
    assert_rows(
        metrics,
        to_tuples(query_duckdb(empty, load_sql_definitions()["refresh_dashboard"])),
    )
    assert spark.read.parquet(f"{tmp_path}/venue_list").isEmpty()
    (archive_dir,) = (tmp_path / PREVIOUS_VERSIONS_DIR).iterdir()
    assert len(pq.read_table(archive_dir / "venue_list")) == len(
        read_table(odd, "venues")
    )
    assert len(list(archive_dir.iterdir())) == len(list(tmp_path.iterdir())) - 1 == 10


def test_failed_publish_leaves_existing_reports_unchanged(spark, tmp_path):
    publishing.publish(spark, None, {"a": lambda *_: spark.range(1)}, str(tmp_path))
    failing_df = spark.range(1).selectExpr("int(raise_error('disk full')) AS id")
    reports = {"a": lambda *_: spark.range(5), "b": lambda *_: failing_df}
    with pytest.raises(PySparkException, match="disk full"):
        publishing.publish(spark, None, reports, str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["a"]
    assert spark.read.parquet(f"{tmp_path}/a").count() == 1
