"""Tests that task count, not task size, scales with ranking history, without changing results."""

import re

import pytest

from netcord import Tables, open_tables
from netcord.catalog import JOBS
from netcord.models.form import build_ranking_history
from netcord.operators import observations
from netcord.operators.partitioning import ROWS_PER_TASK_SETTING
from netcord.sources import store
from tests.support import assert_rows, to_tuples

ROWS_PER_TASK = 400
TASKS_PER_CORE = 4


@pytest.fixture
def cores(spark):
    return spark.sparkContext.defaultParallelism


@pytest.fixture
def history(spark, empty, cores):
    """Return tables with 60 weeks per competitor and 25% of rankings on a hot or null key."""
    tables = open_tables(spark, empty)
    num_rows = TASKS_PER_CORE * ROWS_PER_TASK * cores
    rankings = spark.range(0, num_rows, 1, 2).selectExpr(
        "id",
        "int(id % 9 + 1)",
        "0",
        "pmod(hash(id), 500)",
        "int(id % 7)",
        f"IF(id < {num_rows * 3 // 4}, string(id DIV 60), IF(id % 50 = 0, NULL, 'hot'))",
        "date_add(DATE '2023-01-02', int(id % 60) * 7 + IF(id DIV 60 % 3 = 0, 350, 0))",
    )
    competitors = spark.range(num_rows // 100).selectExpr(
        "IF(id = 0, 'hot', string(id))", "string(id)", "'Chile'", "'CHL'", "''"
    )
    dfs = {"competitor_rankings": rankings, "competitors": competitors}
    return tables.replacing(
        **{name: df.toDF(*tables[name].columns) for name, df in dfs.items()}
    )


def get_shuffle_partition_counts(df):
    """Return the partition count of each shuffle in the physical plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [
        int(n) for n in re.findall(r"Exchange \w+partitioning\(.*, (\d+)\), ", plan)
    ]


def test_merge_by_date_writes_with_single_shuffle(
    spark, history, cores, settings, monkeypatch
):
    expected = to_tuples(JOBS["merge_rankings_by_date"](spark, history))
    original_write = store.write_arranged
    partition_counts = []

    def write_spy(df, *args):
        partition_counts.extend(get_shuffle_partition_counts(df))
        original_write(df, *args)

    monkeypatch.setattr(store, "write_arranged", write_spy)
    settings({ROWS_PER_TASK_SETTING: ROWS_PER_TASK})
    assert_rows(JOBS["merge_rankings_by_date"](spark, history), expected)
    assert len(partition_counts) == 1 and partition_counts[0] > 3 * cores


@pytest.mark.parametrize("max_broadcast_keys", [0, 500_000])
def test_load_distributes_hot_key_across_partitions(
    spark, history, settings, monkeypatch, max_broadcast_keys
):
    rankings = history["competitor_rankings"]
    joined = rankings.join(history["competitors"], "competitor_id", "left")
    monkeypatch.setattr(
        "netcord.operators.joins.MAX_BROADCAST_KEYS", max_broadcast_keys
    )
    settings(
        {
            ROWS_PER_TASK_SETTING: ROWS_PER_TASK,
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    loaded = JOBS["load_rankings_feed"](spark, history)
    assert_rows(loaded, to_tuples(joined.select(*rankings.columns, "name", "country")))
    row_partitions = to_tuples(
        loaded.selectExpr("competitor_id", "name", "spark_partition_id()")
    )
    assert (
        len({partition_id for key, _, partition_id in row_partitions if key == "hot"})
        > 1
    )


def test_training_partitions_scale_with_example_count(spark, history, cores, settings):
    def predict_probabilities():
        predictions = to_tuples(JOBS["predict_ranking_exit"](spark, history))
        return {row[:-1]: row[-1] for row in predictions}

    expected = predict_probabilities()
    settings({ROWS_PER_TASK_SETTING: ROWS_PER_TASK})
    training_df = build_ranking_history(history["competitor_rankings"]).training
    assert (
        training_df.rdd.getNumPartitions() > cores
        and not get_shuffle_partition_counts(training_df)
    )
    assert predict_probabilities() == pytest.approx(expected)


def assert_bounded_tasks(spark, history, cores, settings, job_name):
    expected = to_tuples(JOBS[job_name](spark, history))
    settings({ROWS_PER_TASK_SETTING: ROWS_PER_TASK})
    result = JOBS[job_name](spark, history)
    assert get_shuffle_partition_counts(result)[0] == TASKS_PER_CORE * cores
    assert_rows(result, expected)


def test_career_summary_has_bounded_task_size(spark, history, cores, settings):
    assert_bounded_tasks(spark, history, cores, settings, "career_summary")


def test_forecast_example_generation_has_bounded_task_size(
    spark, history, cores, settings
):
    def run_forecast():
        return {
            row[:-1]: row[-1]
            for row in to_tuples(JOBS["forecast_points"](spark, history))
        }

    expected = run_forecast()
    settings({ROWS_PER_TASK_SETTING: ROWS_PER_TASK})
    assert (
        len(build_ranking_history(history["competitor_rankings"]).examples.inputFiles())
        > 3 * cores
    )
    assert run_forecast() == pytest.approx(expected)


def test_forecast_splits_oversized_input_partition_before_shuffle(
    spark, settings, monkeypatch
):
    rankings = spark.range(0, 21_000, 1, 1).selectExpr(
        "id AS rank_id",
        "1 AS rank_pos",
        "0 AS movement",
        "pmod(hash(id), 500) AS points",
        "int(id % 7) AS competitions_played",
        "IF(id % 97 = 0, NULL, IF(id < 1000, 'hot', string(id DIV 20))) AS competitor_id",
        "date_add(DATE '2023-01-02', int(id % 19) * 28) AS ranking_date",
    )
    original_spread = observations.spread
    partition_sizes = []

    def run_forecast():
        result = JOBS["forecast_points"](spark, Tables.of(competitor_rankings=rankings))
        return {row[:-1]: row[-1] for row in to_tuples(result)}

    def spread_spy(df, *args):
        rows_per_partition = (
            df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
        )
        partition_sizes.extend(size for _, size in to_tuples(rows_per_partition))
        return original_spread(df, *args)

    expected = run_forecast()
    monkeypatch.setattr(observations, "spread", spread_spy)
    settings({ROWS_PER_TASK_SETTING: 100})
    assert expected and run_forecast() == pytest.approx(expected)
    assert max(partition_sizes) <= 500


@pytest.mark.parametrize(
    "name", ["rolling_points_form", "rank_changes", "points_spikes"]
)
def test_per_competitor_windows_have_bounded_task_size(
    spark, history, cores, settings, name
):
    assert_bounded_tasks(spark, history, cores, settings, name)
