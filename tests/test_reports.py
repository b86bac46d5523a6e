"""Tests for report sort order and parameters, which the reports' SQL definitions do not cover."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from netcord import Tables, open_tables
from netcord.catalog import JOBS
from netcord.operators.joins import SHORTLIST_FACTOR
from netcord.plans import competitions, countries, rankings, venues
from netcord.sources.tables import run_sql, with_name_collation
from tests.support import assert_rows, read_table, to_records, to_tuples

MONDAY = date(2024, 1, 1)

SORT_KEYS = {
    "parent_child_competitions": lambda row: (row["parent_name"], row["child_name"]),
    "type_distribution_by_category": lambda row: (
        row["category_name"] is not None,
        row["category_name"] or "",
        -row["count_by_type"],
    ),
    "venue_count_by_country": lambda row: -row["venues_in_country"],
    "competitors_with_rank": lambda row: (
        row["rank_pos"] is not None,
        row["rank_pos"] or 0,
    ),
    "top_ranked_competitors": lambda row: row["rank_pos"],
    "top_ranked_summary": lambda row: row["rank_pos"],
    "competitor_count_by_country": lambda row: -row["competitor_count"],
    "latest_top_points": lambda row: -row["points"],
    "ranking_leaderboard": lambda row: row["rank_pos"],
    "country_analysis": lambda row: -row["competitor_count"],
}


def competitor(key, name="", country=""):
    return key, name, country, "UNK", ""


@pytest.mark.parametrize("name", SORT_KEYS)
def test_sort_order(spark, sample, name):
    keys = [SORT_KEYS[name](row) for row in JOBS[name](spark, sample).collect()]
    assert len(keys) > 1 and keys == sorted(keys)


def test_mean_rounds_half_away_from_zero(spark, export):
    points = [("up", 1), ("down", -1), *[("up", 0), ("down", 0)] * 31]
    rows = [(n, 1, 0, score, 0, key, None) for n, (key, score) in enumerate(points)]
    competitors = [competitor(key, country=key) for key in ("up", "down")]
    result = countries.country_analysis(
        spark, export(competitors=competitors, competitor_rankings=rows)
    )
    assert_rows(result, [("up", 32, 0.0313), ("down", 32, -0.0313)])


def test_leaderboard_skips_any_number_of_unmatched_rankings(spark, export):
    unmatched = [(n, 1, 0, 0, 0, "gone", None) for n in range(1, 5 * SHORTLIST_FACTOR)]
    matched = [
        (n, rank, 0, n, 0, "a", None) for n, rank in ((0, 1), (900, 7), (800, 7))
    ]
    source = export(
        competitors=[competitor("a")], competitor_rankings=unmatched + matched
    )
    top_rows = rankings.ranking_leaderboard(spark, source, k=2).collect()
    assert [row.points for row in top_rows] == [0, 800]


def test_ranking_with_null_competitor_id_can_determine_latest_week(spark, export):
    rows = [(1, 1, 0, 99, 0, "a", MONDAY), (2, 1, 0, 99, 0, None, date(2024, 1, 8))]
    source = export(competitors=[competitor("a", "Rojas")], competitor_rankings=rows)
    for name in ("latest_top_points", "search_competitors", "country_top_competitors"):
        assert JOBS[name](spark, source).isEmpty()


def test_search_matches_literal_substring_ignoring_case_and_accents(spark, export):
    names = {"a": "Pérez", "b": "PÉREZ", "c": "Perez", "d": "P.rez%"}
    source = export(
        competitors=[competitor(key, name) for key, name in names.items()],
        competitor_rankings=[
            (n, n, 0, 50, 0, key, MONDAY) for n, key in enumerate(names, start=1)
        ],
    )

    def get_matching_ids(fragment, **filters):
        result = rankings.search_competitors(spark, source, fragment, **filters)
        return "".join(sorted(row["competitor_id"] for row in to_records(result)))

    assert (
        get_matching_ids("pÈr"),
        get_matching_ids("P.r"),
        get_matching_ids("%"),
    ) == ("abc", "d", "d")
    assert (
        get_matching_ids("", min_rank=2, max_rank=3),
        get_matching_ids("", min_points=51),
    ) == ("bc", "")


def test_spike_in_latest_week_is_flagged(spark, export):
    points_history = {
        "latest": [100, 100, 100, 100_000],
        "middle": [5, 900, 5],
        "alone": [100_000],
    }
    weekly_points = [
        (key, *entry)
        for key, scores in points_history.items()
        for entry in enumerate(scores)
    ]
    rows = [
        (rank_id, 1, 0, points, 0, key, MONDAY + timedelta(weeks=week))
        for rank_id, (key, week, points) in enumerate(weekly_points)
    ]
    spikes_df = JOBS["points_spikes"](spark, export(competitor_rankings=rows))
    assert_rows(
        spikes_df["competitor_id", "points"], [("latest", 100_000), ("middle", 900)]
    )


def test_parameters_override_defaults(spark, odd):
    competition_rows = read_table(odd, "competitions")
    singles_rows = [row for row in competition_rows if row["type"] == "singles"]
    assert_rows(competitions.competitions_of_type(spark, odd, "Singles"), singles_rows)
    unnamed_category_rows = [
        row for row in competition_rows if row["category_id"] == "k3"
    ]
    assert_rows(
        competitions.competitions_in_category(spark, odd, ""), unnamed_category_rows
    )
    padded_name_rows = [
        row for row in read_table(odd, "venues") if row["complex_id"] == "x4"
    ]
    assert_rows(venues.venues_in_complex(spark, odd, "Nacional "), padded_name_rows)


def test_collation_applies_to_names_but_not_join_keys(spark, export):
    venue_rows = [("v1", "Chile", "x"), ("v2", "CHILÉ", "X"), ("v3", "Peru", "x")]
    source = export(
        complexes=[("x", "Nacional")],
        venues=[
            (key, "", "", country, "", "", complex_id)
            for key, country, complex_id in venue_rows
        ],
    )
    tables = with_name_collation(open_tables(spark, source))
    assert to_tuples(
        venues.venue_count_by_country(spark, tables).drop("country_name")
    ) == [(2,), (1,)]
    matched_df = venues.venues_in_complex(spark, tables, "NACIONAL")
    assert_rows(matched_df.select("venue_id"), [("v1",), ("v3",)])


def test_sql_parameters_prevent_injection(spark, odd):
    # Synthetic SQL injection payload for this test.
    payload = "' OR 1 = 1; DROP TABLE venues --"
    assert competitions.run_parameterized_sql(spark, odd, fragment=payload).isEmpty()
    statement = (
        "SELECT :text AS text, count(*) FROM venues WHERE length(venue_id) > :least"
    )
    assert to_tuples(run_sql(spark, odd, statement, {"text": payload, "least": 2})) == [
        (payload, 30)
    ]


def test_concurrent_statements_read_their_own_sources(spark):
    def query_venue_count(num_rows):
        source = Tables.of(venues=spark.range(num_rows), complexes=spark.range(1))
        return run_sql(spark, source, "SELECT count(*) FROM venues").first()[0]

    with ThreadPoolExecutor(8) as pool:
        assert list(pool.map(query_venue_count, range(24))) == list(range(24))
