"""Forecast competitors' points and ranking exits twelve weeks ahead.

Both models train on all but the last 26 weeks of history and score every observation in that
holdout period, alongside the actual outcome where known. They are linear in engineered features,
so each training iteration is a single aggregation regardless of the size of the history.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.functions.numbers import log_scale
from netcord.models.form import HORIZON_DAYS, build_ranking_history
from netcord.operators.observations import OBSERVATION_KEY
from netcord.sources.tables import Source, open_tables

# Just enough regularization to keep the fit solvable when a short history has constant features.
RIDGE_PENALTY = 1e-3
MAX_POINTS = 2**31 - 1


def forecast_points(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast each competitor's points 84 days ahead. Without training data, predict no change."""
    history = build_ranking_history(open_tables(spark, source)["competitor_rankings"])
    log_change = log_scale(F.col("points_ahead")) - F.col("level")
    training = history.training.withColumn("label", log_change).filter(
        "points_ahead IS NOT NULL"
    )
    if training.isEmpty():
        scored = history.held_out.withColumn("prediction", F.lit(0.0))
    else:
        model = LinearRegression(solver="normal", regParam=RIDGE_PENALTY).fit(training)
        scored = model.transform(history.held_out)
    return scored.selectExpr(
        *OBSERVATION_KEY,
        "points",
        "points_ahead AS actual_points",
        f"least(expm1(greatest(level + prediction, 0)), {MAX_POINTS}) AS predicted_points",
    )


def predict_ranking_exit(spark: SparkSession, source: Source) -> DataFrame:
    """Predict the probability of being unranked 57 to 84 days ahead (0.5 without training data)."""
    history = build_ranking_history(open_tables(spark, source)["competitor_rankings"])
    training = history.training.selectExpr(
        "features", "CAST(exited AS DOUBLE) AS label"
    )
    if training.isEmpty():
        scored, probability = history.held_out, F.lit(0.5)
    else:
        model = LogisticRegression(regParam=RIDGE_PENALTY, maxIter=30, tol=1e-3).fit(
            training
        )
        scored = model.transform(history.held_out)
        probability = vector_to_array("probability")[1]
    is_label_known = F.col("day") <= history.latest_day - HORIZON_DAYS
    return scored.select(
        *OBSERVATION_KEY,
        F.when(is_label_known, F.col("exited")).alias("exited"),
        probability.alias("exit_probability"),
    )
