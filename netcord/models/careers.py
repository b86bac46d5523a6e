"""Segment competitors into career types."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.functions.numbers import log_scale
from netcord.operators.observations import career_observations, observations
from netcord.operators.partitioning import is_large
from netcord.sources.tables import Source, open_tables, get_output_store
from netcord.workspace import materialize_and_measure

CAREER_FEATURES = ["dates_ranked", "mean_log_points", "mean_played"]
SEGMENT_TABLE = "career_segments"
# Training converges once no centroid moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.02
# A standard deviation below this is floating-point noise in a constant feature.
_MIN_SPREAD = 1e-9


def cluster_careers(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    num_segments: int = 5,
) -> DataFrame:
    """Assign each ranked competitor a segment by k-means on longevity, strength and activity.

    Each segment's size and centroid, in unscaled feature units, are written to the
    `career_segments` table in the store at `output`.
    """
    rankings = open_tables(spark, source)["competitor_rankings"]
    # Centroid initialization depends on row order, so only repartition when memory requires it.
    get_observations = (
        career_observations if is_large(spark, rankings.count()) else observations
    )
    careers = (
        get_observations(rankings)
        .groupBy("competitor_id")
        .agg(
            F.count("*").alias("dates_ranked"),
            F.avg(log_scale(F.col("points"))).alias("mean_log_points"),
            F.avg("competitions_played").alias("mean_played"),
        )
    )
    assignments = _assign_segments(careers, num_segments)
    centroids = assignments.groupBy("segment").agg(
        F.count("*").alias("size"),
        *(F.avg(name).alias(name) for name in CAREER_FEATURES),
    )
    with get_output_store(spark, output).transaction() as transaction:
        transaction.replace(SEGMENT_TABLE, centroids)
    return assignments


def _assign_segments(careers: DataFrame, num_segments: int) -> DataFrame:
    careers, metrics = materialize_and_measure(
        careers,
        rows=F.count("*"),
        **{f"mean_{name}": F.avg(name) for name in CAREER_FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in CAREER_FEATURES},
    )
    standardized = [
        (F.col(name) - metrics[f"mean_{name}"]) / metrics[f"spread_{name}"]
        for name in CAREER_FEATURES
        if metrics["rows"] and metrics[f"spread_{name}"] > _MIN_SPREAD
    ]
    if not standardized:
        return careers.withColumn("segment", F.lit(0))
    features = careers.withColumn("features", array_to_vector(F.array(standardized)))
    k_means = KMeans(
        k=num_segments,
        predictionCol="segment",
        seed=1,
        maxIter=100,
        tol=CENTRE_TOLERANCE,
    )
    return k_means.fit(features).transform(features).drop("features")
