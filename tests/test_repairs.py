"""Tests for the tables repair jobs write. Return values are checked against the SQL definitions."""

import pytest

from netcord import Store, open_tables
from netcord.operators.ordered import ROWS_PER_BLOCK_SETTING
from netcord.plans import repairs
from netcord.plans.store_audits import check_foreign_keys
from netcord.schema import COMPETITIONS, RANKINGS, VENUES
from netcord.sql_definitions import load_sql_definitions
from tests.support import assert_rows, query_duckdb, read_table, to_records, to_tuples

JOBS_UNDER_TEST = [
    repairs.merge_duplicate_competitors,
    repairs.date_undated_rankings,
    repairs.quarantine_orphans,
    repairs.standardize_countries,
]


@pytest.fixture(scope="module")
def folder(odd):
    return odd


def test_deduplicates_competitors_and_their_rankings(spark, folder, runs):
    job = repairs.merge_duplicate_competitors
    store = Store(spark, runs.output(job))
    records = to_records(runs[job])
    assert_rows(
        store.read(RANKINGS.name), [row for row in records if not row["replaced_by"]]
    )
    assert_rows(
        store.read(repairs.DROPPED_RANKINGS),
        [row for row in records if row["replaced_by"]],
    )
    id_mapping = dict(to_tuples(store.read(repairs.RETIRED_COMPETITORS)))
    remaining = [
        r
        for r in read_table(folder, "competitors")
        if r["competitor_id"] not in id_mapping
    ]
    assert_rows(store.read("competitors"), remaining)
    assert id_mapping and set(id_mapping.values()) <= {
        row["competitor_id"] for row in remaining
    }

    rerun = job(spark, store.root)
    assert rerun.filter(
        "replaced_by IS NOT NULL OR original_id != competitor_id"
    ).isEmpty()


def test_backfill_changes_only_missing_dates(spark, folder, runs):
    job = repairs.date_undated_rankings
    dates_by_id = {row["rank_id"]: row["ranking_date"] for row in to_records(runs[job])}
    expected = [
        row | {"ranking_date": row["ranking_date"] or dates_by_id[row["rank_id"]]}
        for row in read_table(folder, RANKINGS.name)
    ]
    assert_rows(open_tables(spark, runs.output(job))[RANKINGS.name], expected)
    assert job(spark, runs.output(job)).filter("ranking_date IS NOT NULL").isEmpty()


def test_backfill_finds_adjacent_dates_across_block_boundaries(spark, sample, settings):
    settings({ROWS_PER_BLOCK_SETTING: 2000})
    expected = query_duckdb(sample, load_sql_definitions()["date_undated_rankings"])
    assert_rows(repairs.date_undated_rankings(spark, sample), to_tuples(expected))


def test_union_of_valid_and_quarantined_rows_equals_input(spark, folder, runs):
    store = Store(spark, runs.output(repairs.quarantine_orphans))
    assert check_foreign_keys(spark, store.root).isEmpty()
    for table in (COMPETITIONS, VENUES, RANKINGS):
        orphans = store.read(repairs.quarantine_table_name(table.name)).select(
            table.column_names
        )
        assert not orphans.isEmpty()
        assert_rows(
            store.read(table.name).union(orphans), read_table(folder, table.name)
        )


def test_country_standardization_is_persisted_and_idempotent(spark, folder, runs):
    job = repairs.standardize_countries
    assert any(row["changed"] for row in to_records(runs[job]))
    rerun = job(spark, runs.output(job))
    assert_rows(rerun, [row | {"changed": False} for row in to_records(runs[job])])
    venues = open_tables(spark, runs.output(job))["venues"]
    assert_rows(
        venues.drop("country_name", "country_code"), read_table(folder, "venues")
    )
