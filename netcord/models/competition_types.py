"""Predict a competition's type from its name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.functions.text import lower_and_trim
from netcord.operators.joins import prepare_for_skew_join
from netcord.sources.tables import Source, open_tables
from netcord.workspace import materialize, materialize_and_measure

# Additive smoothing: the pseudocount per word, split across types in proportion to token count.
SMOOTHING = 4


def infer_competition_type(spark: SparkSession, source: Source) -> DataFrame:
    """Predict each competition's type from the words in its name using naive Bayes.

    Competitions whose id ends in 0 or 5 are held out of training to measure accuracy. The
    prediction is null only if there are no labelled training rows. The model is a table with one
    row per observed (word, type) pair, so it scales to any number of words and types.
    """
    competitions = open_tables(spark, source)["competitions"].select(
        "competition_id",
        F.nullif(lower_and_trim("type"), F.lit("")).alias("known_type"),
        F.expr("right(competition_id, 1) IN ('0', '5') AS held_out"),
        # Uppercase first so that "ß" and "SS" normalize to the same string.
        F.expr(
            r"regexp_extract_all(lower(upper(competition_name)), r'(?U)\w+', 0) AS words"
        ),
    )
    training = competitions.filter("known_type IS NOT NULL AND NOT held_out")
    training = training.selectExpr("known_type AS type", "words")
    type_stats, metrics = materialize_and_measure(
        training.groupBy("type").agg(
            F.log(F.count("*")).alias("prior"), F.sum(F.size("words")).alias("size")
        ),
        size=F.sum("size"),
        prior=F.max("prior"),
        commonest=F.expr("min_by(type, struct(-prior, type))"),
    )
    # Log-likelihood relative to an unseen word, whose smoothed probability is equal for all types.
    weight = F.log1p(
        F.col("count") / F.col("size") * F.lit(metrics["size"]) / SMOOTHING
    )
    weights = materialize(
        training.select("type", F.explode("words").alias("word"))
        .groupBy("type", "word")
        .count()
        .join(type_stats, "type")
        .select("word", "type", "prior", weight.alias("weight"))
    )
    best_candidates = (
        competitions.select("competition_id", F.explode("words").alias("word"))
        .join(prepare_for_skew_join(weights), "word")
        .groupBy("competition_id", "type", "prior")
        .agg(F.expr("round(-prior - sum(weight), 9) AS cost"))
        .groupBy("competition_id")
        .agg(F.min(F.struct("cost", "type")).alias("best"))
    )
    # Among types that share no word with a name, only the majority class can score highest.
    majority_class = F.lit(metrics["commonest"]).cast("string")
    predicted = F.when(
        -F.col("best.cost") > F.lit(metrics["prior"]), F.col("best.type")
    )
    return competitions.join(best_candidates, "competition_id", "left").select(
        "competition_id",
        "known_type",
        "held_out",
        predicted.otherwise(majority_class).alias("predicted_type"),
    )
