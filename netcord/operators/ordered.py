"""Running aggregates over sequences that are too long for one window partition.

Each sequence is split into consecutive blocks that are scanned independently. Results are
propagated across blocks using only one summary row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netcord.workspace import materialize

ROWS_PER_BLOCK_SETTING = "spark.netcord.rowsPerBlock"
DEFAULT_ROWS_PER_BLOCK = 250_000


def rows_per_block(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_BLOCK_SETTING, str(DEFAULT_ROWS_PER_BLOCK)))


def assign_range_blocks(rows: DataFrame, order: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a `block` id that increases with `order`; return the rows and the maximum block count.

    Blocks are roughly equal in size regardless of distribution, and rows that tie on `order` share
    a block. `rows` is scanned several times, so it should be materialized. The result is
    materialized because every action resamples the range boundaries.
    """
    num_blocks = ceil(rows.count() / rows_per_block(rows.sparkSession))
    if num_blocks <= 1:
        return rows.withColumn("block", F.lit(0)), num_blocks
    partitioned = rows.repartitionByRange(num_blocks, *order).withColumn(
        "block", F.spark_partition_id()
    )
    return materialize(partitioned), num_blocks


def with_preceding_sum(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of `value_col` over preceding rows (0 if none). Requires a `block` column."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))

    return _with_preceding_aggregate(
        rows, output_col, value_col, order, within, F.sum, null_safe_add
    )


def with_preceding_max(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the max of `value_col` over preceding rows (null if none). Requires a `block` column."""
    return _with_preceding_aggregate(
        rows, output_col, value_col, order, within, F.max, F.greatest
    )


def _with_preceding_aggregate(
    rows: DataFrame,
    output_col: str,
    value_col: str,
    order: Sequence[str],
    within: Sequence[str],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    block_key = [*within, "block"]
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    block_prefixes = (
        rows.groupBy(block_key)
        .agg(aggregate(value_col).alias(value_col))
        .select(
            *block_key,
            aggregate(value_col).over(
                preceding_window.partitionBy(*within).orderBy("block")
            ),
        )
        .toDF(*block_key, output_col)
    )
    local_prefix = aggregate(value_col).over(
        preceding_window.partitionBy(block_key).orderBy(*order)
    )
    return rows.join(block_prefixes, block_key).withColumn(
        output_col, combine(F.col(output_col), local_prefix)
    )
