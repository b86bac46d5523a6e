"""Build slowly changing dimension (SCD) Type 2 history from repeated observations of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netcord.operators.ordered import assign_range_blocks
from netcord.workspace import materialize


def build_version_history(
    observations: DataFrame, key: str, tracked_cols: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return one row per version of a key, starting a new version when a tracked column changes.

    Columns: the key, the tracked columns, version (from 1), valid_from (the first column of
    `order`), valid_to (the next version's valid_from) and is_current. `order` must be unique within
    a key. A key's observations may span many range blocks, so no single task has to sort them all.
    """
    blocked_df, _ = assign_range_blocks(materialize(observations), [key, *order])
    block_window = Window.partitionBy(key, "block").orderBy(*order)
    changes = (
        blocked_df.withColumn("values", F.struct(*tracked_cols))
        .withColumn("previous", F.lag("values").over(block_window))
        .filter("NOT values <=> previous")
        .select(
            key,
            "block",
            "values",
            F.col(order[0]).alias("valid_from"),
            F.lead(order[0]).over(block_window).alias("next_in_block"),
            F.row_number().over(block_window).alias("number"),
        )
    )
    return (
        changes.join(_get_block_boundaries(changes, key), [key, "block"])
        .filter("number > repeats")
        .selectExpr("*", "CAST(versions_before + number - repeats AS INT) AS version")
        .selectExpr(
            key,
            "values.*",
            "version",
            "valid_from",
            "IF(number < changes, next_in_block, next_opening.valid_from) AS valid_to",
            "number = changes AND next_opening IS NULL AS is_current",
        )
    )


def _get_block_boundaries(changes: DataFrame, key: str) -> DataFrame:
    """Compute the metadata needed to merge a key's versions across block boundaries.

    `repeats` is 1 if the block's first row continues the previous block's last version.
    `next_opening` holds the start of the first new version in a later block.
    """
    key_window = Window.partitionBy(key).orderBy("block")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = preceding_window.orderBy(F.desc("block"))
    block_stats = changes.groupBy(key, "block").agg(
        F.count("*").alias("changes"),
        F.min_by("values", "number").alias("first_values"),
        F.max_by("values", "number").alias("last_values"),
        F.expr("max(struct(valid_from)) FILTER (WHERE number = 1) AS first_change"),
        F.expr("max(struct(valid_from)) FILTER (WHERE number = 2) AS second_change"),
    )
    repeats = (
        F.col("first_values")
        .eqNullSafe(F.lag("last_values").over(key_window))
        .cast("int")
    )
    version_count = F.col("changes") - F.col("repeats")
    first_version_start = F.expr("IF(repeats = 1, second_change, first_change)")
    return block_stats.withColumn("repeats", repeats).select(
        key,
        "block",
        "changes",
        "repeats",
        F.coalesce(F.sum(version_count).over(preceding_window), F.lit(0)).alias(
            "versions_before"
        ),
        F.last(first_version_start, ignorenulls=True)
        .over(following_window)
        .alias("next_opening"),
    )
