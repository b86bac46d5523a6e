"""Partition and sort tables on write so common lookups can use data skipping instead of indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame

from netcord.schema import Layout


def rebalance_partitions(rows: DataFrame, layout: Layout) -> DataFrame:
    """Rebalance by the partition column to avoid small files. Large partitions are split."""
    return rows.hint("rebalance", layout.partition_by) if layout.partition_by else rows


def write_arranged(rows: DataFrame, layout: Layout, folder: str) -> None:
    """Write Parquet to a new directory, sorting each file by the layout's lookup columns.

    String columns are sorted to enable data skipping with Parquet min/max statistics. Partitioning
    by them would lose the distinction between null and ''.
    """
    if layout.lookup_columns:
        rows = rows.sortWithinPartitions(layout.lookup_columns)
    rows.write.parquet(folder, partitionBy=layout.partition_by)
