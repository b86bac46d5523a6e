"""Tests for the physical plan properties that determine how reports scale on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from netcord import open_tables
from netcord.catalog import JOBS
from netcord.feeds.admission import build_feed_batches
from netcord.feeds.mapping import RANKING_FEED
from netcord.operators import hierarchy, joins
from netcord.plans import (
    competitions,
    countries,
    dashboard,
    normalized,
    rankings,
    trends,
    venues,
)
from netcord.workspace import materialize, scratch_scope, get_shared_folder
from tests.support import assert_rows, to_tuples

REPORT_MODULES = (
    competitions,
    countries,
    dashboard,
    normalized,
    rankings,
    trends,
    venues,
)
REPORTS = [
    name
    for name, job in JOBS.items()
    if job.__module__ in {m.__name__ for m in REPORT_MODULES}
]


@pytest.fixture
def as_if_huge(settings, monkeypatch):
    """Simulate large tables by disabling broadcast joins and lowering the AQE skew thresholds."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )


@pytest.fixture
def plan(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lopsided(spark, empty):
    """Return skewed tables in which a third of the rows share the same foreign key."""
    base_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id",
        "string(id) AS key",
        "string(IF(id % 3 = 0, 0, id)) AS hot",
        "hash(id) AS figure",
    )
    exprs = {
        "competitions": ["key", "key", "hot", "''", "''", "hot"],
        "categories": ["key", "key"],
        "complexes": ["key", "key"],
        "venues": ["key", "key", "''", "''", "''", "''", "hot"],
        "competitors": ["key", "key", "''", "''", "''"],
        "competitor_rankings": [
            "id",
            "1",
            "0",
            "figure",
            "0",
            "hot",
            "DATE '2024-01-01'",
        ],
    }
    tables = open_tables(spark, empty)
    dfs = {
        name: base_df.selectExpr(exprs[name]).toDF(*tables[name].columns)
        for name in exprs
    }
    return tables.replacing(**dfs)


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_udf_cross_join_or_forced_broadcast(spark, odd, plan, name):
    assert not re.search(
        "Python|InArrow|Cartesian|Broadcast", plan(JOBS[name](spark, odd))
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "name",
    [
        "check_foreign_keys",
        "competitors_with_rank",
        "inherit_competition_category",
        "latest_top_points",
        "load_rankings_feed",
        "parent_child_competitions",
        "venue_directory",
    ],
)
def test_hot_join_key_triggers_skew_join(spark, lopsided, plan, name):
    result = JOBS[name](spark, lopsided)
    result.collect()
    assert "skew=true" in plan(result, "simple")


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("name", ["competition_roots", "competition_subtree_totals"])
def test_hierarchy_traversal_uses_skew_join_for_hot_parent(
    spark, lopsided, plan, monkeypatch, name
):
    original_materialize = hierarchy.materialize_and_measure
    iteration_plans = []

    def materialize_spy(df, **metrics):
        df.collect()
        iteration_plans.append(plan(df, "simple"))
        return original_materialize(df, **metrics)

    monkeypatch.setattr(hierarchy, "materialize_and_measure", materialize_spy)
    JOBS[name](spark, lopsided)
    assert "skew=true" in iteration_plans[0]


def test_predicate_pushdown_and_column_pruning(spark, sample, plan):
    plan_text = plan(rankings.top_ranked_competitors(spark, sample))
    assert "LessThanOrEqual(rank_pos,5)" in plan_text
    assert "movement" not in plan_text and "abbreviation" not in plan_text


def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan):
    plan_text = plan(trends.weekly_top_points(spark, sample), "simple")
    assert re.search("WindowGroupLimit.*Partial", plan_text)


def test_streaks_filter_rankings_before_aggregation(spark, sample, plan):
    plan_text = plan(trends.top_five_streaks(spark, sample), "simple")
    assert plan_text.index("partial_max_by") < plan_text.index("LeftSemi")


def test_streaks_are_unchanged_without_semi_join_filter(spark, odd, monkeypatch):
    expected = to_tuples(trends.top_five_streaks(spark, odd))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert_rows(trends.top_five_streaks(spark, odd), expected)


def test_country_total_filters_rankings_before_aggregation(spark, sample, plan):
    plan_text = plan(countries.country_total_points(spark, sample), "simple")
    assert plan_text.index("partial_sum(points") < plan_text.index("LeftSemi")


def test_leaderboard_rank_filter_is_pushed_down(spark, sample, plan):
    assert "LessThanOrEqual(rank_pos," in plan(
        rankings.ranking_leaderboard(spark, sample)
    )


def test_search_filters_competitors_before_join(spark, sample, plan):
    plan_text = plan(rankings.search_competitors(spark, sample), "simple")
    assert plan_text.index("Join") < plan_text.index("Contains")


@pytest.mark.parametrize(
    "name, feeds",
    [("venue_change_log", 1), ("flatten_feed_items", 3), ("check_feed_columns", 3)],
)
def test_each_feed_is_parsed_once(spark, sample, plan, name, feeds):
    assert (
        len(re.findall(r"parseJson\(concat\(\[, body", plan(JOBS[name](spark, sample))))
        == feeds
    )


def test_only_duplicate_documents_are_shuffled(spark, sample, plan):
    batches = build_feed_batches(
        open_tables(spark, sample)["ranking_feed"], RANKING_FEED
    )
    (shuffle_subplan,) = plan(batches, "simple").split("Exchange hashpartitioning")[1:]
    assert "LeftSemi" in shuffle_subplan and "LeftAnti" not in shuffle_subplan


def test_feed_rows_are_unchanged_when_duplicate_ids_exceed_broadcast_limit(
    spark, odd, monkeypatch
):
    expected = to_tuples(normalized.normalize_rankings(spark, odd))
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    assert_rows(normalized.normalize_rankings(spark, odd), expected)


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_deletes_only_its_own_intermediate_tables(spark):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        scoped_df = materialize(outer_df)
    exists = [
        Path(urlsplit(df.inputFiles()[0]).path).exists() for df in (outer_df, scoped_df)
    ]
    assert exists == [True, False]


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
