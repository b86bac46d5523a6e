"""Build features and labels for each competitor and date from the ranking history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netcord.functions.numbers import log_scale
from netcord.operators.observations import (
    OBSERVATION_KEY,
    competitor_history_window,
    career_observations,
)
from netcord.operators.partitioning import read_in_bounded_splits
from netcord.workspace import materialize_and_measure

HORIZON_DAYS = 12 * 7
# A competitor has exited if it is unranked for this many days at the end of the horizon.
ABSENCE_DAYS = 4 * 7
HELD_OUT_DAYS = 26 * 7
# Points more than about 12x those of both preceding rows are treated as a data entry error.
SPIKE_LOG_RATIO = 2.5

# Points are a rolling one-year sum, so they rise for newcomers and decay once gains stop.
FEATURES = {
    "level": "level",
    "trend": "greatest(-2, least(2, level - earlier_level))",
    "gain_rate": "(gains - earlier_gains) / (lists - earlier_lists)",
    "activity": "ln(1 + played)",
    "seniority": "least(days_ranked, 364) / 364",
    "novelty": "exp(-days_ranked / 56)",
    "headroom": "(1 - least(days_ranked, 364) / 364) / (1 + played)",
    "short_lull": "least(days_idle, 56) / 56",
    "long_lull": "least(days_idle, 182) / 182",
}


@dataclass(frozen=True)
class TemporalSplit:
    """A time-based train/holdout split that prevents data leakage from after the cutoff."""

    examples: DataFrame
    latest_day: int

    @property
    def cutoff_day(self) -> int:
        return self.latest_day - HELD_OUT_DAYS

    @property
    def training(self) -> DataFrame:
        """The examples whose horizon ends on or before the cutoff, with a `features` vector."""
        return self._assembled(F.col("day") <= self.cutoff_day - HORIZON_DAYS)

    @property
    def held_out(self) -> DataFrame:
        """The examples after the cutoff, with a `features` vector."""
        return self._assembled(F.col("day") > self.cutoff_day)

    def _assembled(self, condition: Column) -> DataFrame:
        features = array_to_vector(F.array(*FEATURES))
        return self.examples.filter(condition).withColumn("features", features)


def build_ranking_history(rankings: DataFrame) -> TemporalSplit:
    """Build one example per observation, materialized for reuse across training iterations.

    Each example has the observation key, `day`, `points`, the labels `points_ahead` and `exited`,
    and the FEATURES columns. The `level` feature is log points with spikes removed.
    """
    exit_window = competitor_history_window().rangeBetween(
        HORIZON_DAYS - ABSENCE_DAYS + 1, HORIZON_DAYS
    )
    labels = {
        "points_ahead": F.max("points").over(
            competitor_history_window().rangeBetween(HORIZON_DAYS, HORIZON_DAYS)
        ),
        "exited": F.count("*").over(exit_window) == 0,
    }
    features = [
        f"CAST({formula} AS DOUBLE) AS {name}" for name, formula in FEATURES.items()
    ]
    examples, metrics = materialize_and_measure(
        _with_rolling_stats(
            career_observations(rankings).withColumns(labels)
        ).selectExpr(*OBSERVATION_KEY, "day", "points", *labels, *features),
        latest=F.max("day"),
    )
    # Training caches each partition uncompressed, at several times the size of its Parquet split.
    return TemporalSplit(read_in_bounded_splits(examples), metrics["latest"] or 0)


def _with_rolling_stats(history: DataFrame) -> DataFrame:
    """Add the running statistics used by FEATURES. No window frame looks past the row's date."""
    cumulative_window = competitor_history_window().rangeBetween(
        Window.unboundedPreceding, 0
    )
    lagged_window = competitor_history_window().rangeBetween(
        Window.unboundedPreceding, -HORIZON_DAYS
    )
    current, lag_1, lag_2 = (
        log_scale(F.lag("points", n).over(competitor_history_window()))
        for n in range(3)
    )
    is_spike = current - F.greatest(lag_1, lag_2) > SPIKE_LOG_RATIO
    has_gained = lag_1.isNull() | (current > lag_1)
    base_columns = {
        "level": F.when(is_spike, lag_1).otherwise(current),
        "gain_day": F.when(has_gained, F.col("day")),
    }
    running_stats = {
        "played": F.greatest("competitions_played", F.lit(0.0)),
        "days_ranked": F.col("day") - F.min("day").over(cumulative_window),
        "days_idle": F.col("day") - F.max("gain_day").over(cumulative_window),
        "gains": F.count("gain_day").over(cumulative_window),
        "lists": F.count("*").over(cumulative_window),
        "earlier_level": F.coalesce(
            F.last("level").over(lagged_window),
            F.first("level").over(cumulative_window),
        ),
        "earlier_gains": F.count("gain_day").over(lagged_window),
        "earlier_lists": F.count("*").over(lagged_window),
    }
    return history.withColumns(base_columns).withColumns(running_stats)
