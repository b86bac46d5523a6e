"""Select rows per key, reducing map-side so that no single task receives all rows of a hot key."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `order`. Nulls rank lowest."""
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*map(F.desc, order))
    )
    return (
        rows.withColumn("_recency", row_number).filter("_recency = 1").drop("_recency")
    )


def top_k_per_group(
    rows: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first `k` rows of each group, numbered from 1 in a new `place` column.

    For `k` up to `spark.sql.optimizer.windowGroupLimitThreshold` (1000), Spark keeps only `k` rows
    per group in each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def top_k_with_ties(
    rows: DataFrame, group_col: str, score_col: str, k: int
) -> DataFrame:
    """Return the top `k` rows per group by score, including ties, with their rank in `place`.

    Ranks are computed from counts per score, so even a very large tie is one row in the window.
    """
    score_counts = rows.groupBy(group_col, score_col).agg(F.count("*").alias("tied"))
    top_scores = top_k_per_group(score_counts, [group_col], [F.desc(score_col)], k)
    running_count = F.sum("tied").over(
        Window.partitionBy(group_col).orderBy(F.desc(score_col))
    )
    ranks = top_scores.withColumn("place", running_count - F.col("tied") + 1).filter(
        F.col("place") <= k
    )
    return rows.join(
        ranks.select(group_col, score_col, F.col("place").cast("int")),
        [group_col, score_col],
    )
