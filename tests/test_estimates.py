"""Tests that approximate aggregations stay within their error bounds."""

from collections import defaultdict
from datetime import date, timedelta
from math import ceil, floor

import pytest

from netcord import Store
from netcord.plans import estimates
from tests.support import read_table, to_records, write_export


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Write enough competitors to push the sketches out of exact mode, on dates a year apart."""
    days = [date(2022, 1, 3) + timedelta(days=n) for n in (0, 1, 363, 364, 365, 900)]
    rankings = [
        (n, 1, 0, n * n % 99_991, 0, f"p{n * 7 % 90_001}", days[n % len(days)])
        for n in range(150_000)
    ]
    competitors = [(f"p{n}", "", "AB"[n % 2], "", "") for n in range(90_000)]
    tables = {"competitor_rankings": rankings, "competitors": competitors}
    return write_export(tmp_path_factory.mktemp("crowded"), tables)


@pytest.fixture(params=["sample", "odd", "empty", "crowded"])
def source(request):
    return request.getfixturevalue(request.param)


def is_close(estimate, ids):
    exact = len(set(ids))
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def get_ranking_keys(source):
    rows = read_table(source, "competitor_rankings")
    keys = [(row["competitor_id"], row["ranking_date"]) for row in rows]
    return [key for key in keys if None not in key]


def test_approx_ranked_competitors(spark, source):
    countries = {
        row["competitor_id"]: row["country"]
        for row in read_table(source, "competitors")
    }
    groups = defaultdict(list)
    for key, day in get_ranking_keys(source):
        if key in countries:
            groups["country_season", countries[key], day.year].append(key)
            groups["country", countries[key], None].append(key)
            groups["season", None, day.year].append(key)
            groups["all", None, None].append(key)
    for row in to_records(estimates.approx_ranked_competitors(spark, source)):
        ids = groups.pop((row["scope"], row["country"], row["season"]))
        assert row["ranking_rows"] == len(ids)
        assert is_close(row["competitors_estimate"], ids)
    assert not groups


def test_approx_points_quantiles(spark, source):
    by_date = defaultdict(list)
    for row in read_table(source, "competitor_rankings"):
        by_date[row["ranking_date"]].append(row["points"])
    for row in to_records(estimates.approx_points_quantiles(spark, source)):
        points = sorted(by_date.pop(row["ranking_date"]))
        assert row["ranking_rows"] == len(points)
        assert row["p50"] <= row["p90"] <= row["p99"]
        for name, quantile in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            lower = floor((quantile - 0.005) * len(points))
            upper = ceil((quantile + 0.005) * len(points))
            assert row[name] in points[max(lower - 1, 0) : upper]
    assert not by_date


def test_approx_rolling_competitors(spark, source, tmp_path):
    by_date = defaultdict(list)
    for key, day in get_ranking_keys(source):
        by_date[day].append(key)
    actual = to_records(
        estimates.approx_rolling_competitors(spark, source, str(tmp_path))
    )
    assert sorted(row["ranking_date"] for row in actual) == sorted(by_date)
    for row in actual:
        window_end = row["ranking_date"]
        window_ids = [
            key
            for day in by_date
            if 0 <= (window_end - day).days < 364
            for key in by_date[day]
        ]
        assert row["ranking_rows"] == len(by_date[window_end])
        assert is_close(row["date_estimate"], by_date[window_end])
        assert is_close(row["year_estimate"], window_ids)

    summaries = to_records(Store(spark, str(tmp_path)).read("date_summaries"))
    assert len(summaries) == len(by_date)
    assert all(len(row["sketch"]) < 17_000 for row in summaries)
