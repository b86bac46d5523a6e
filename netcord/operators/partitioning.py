"""Scale shuffle and scan parallelism with table size to keep task size bounded.

Adaptive query execution coalesces small partitions, but for a window or an aggregation it never
creates more than `spark.sql.shuffle.partitions`.
"""

from __future__ import annotations

from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.operators.selection import union_all
from netcord.workspace import materialize

ROWS_PER_TASK_SETTING = "spark.netcord.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
# A key is hot if its row count exceeds this fraction of the target rows per task.
HOT_KEY_FRACTION = 0.25
# Tasks that only write shuffle output read this multiple of the target rows, to avoid tiny blocks.
SHUFFLE_INPUT_FACTOR = 4


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def is_large(spark: SparkSession, size: int) -> bool:
    """Return whether `size` rows require more than one task per core."""
    return size > get_rows_per_task(spark) * spark.sparkContext.defaultParallelism


def spread(rows: DataFrame, size: int, *key: str, by_range: bool = False) -> DataFrame:
    """Repartition about `size` rows by key. For small inputs, Spark picks the partition count."""
    spark = rows.sparkSession
    repartition = rows.repartitionByRange if by_range else rows.repartition
    if not is_large(spark, size):
        return repartition(*key)
    return repartition(ceil(size / get_rows_per_task(spark)), *key)


def prepare_for_repartition(rows: DataFrame, size: int) -> DataFrame:
    """Split about `size` rows into input tasks that `spread` can shuffle in bounded memory.

    A map task streams its rows when there are few shuffle partitions. Above the bypass merge
    threshold it sorts them all in memory first, and a well-compressed split can hold tens of
    millions. In that case the rows are staged in small files, which needs no sort, and read back.
    """
    spark = rows.sparkSession
    bypass_threshold = int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )
    if not is_large(spark, size) or size <= bypass_threshold * get_rows_per_task(spark):
        return rows
    return read_in_bounded_splits(
        materialize(rows, get_rows_per_task(spark)), SHUFFLE_INPUT_FACTOR
    )


def get_row_count_and_hot_keys(rows: DataFrame, key: str) -> tuple[int, list]:
    """Return the row count and the non-null hot keys, of which there are at most four per task."""
    is_hot = F.col("count") > HOT_KEY_FRACTION * get_rows_per_task(rows.sparkSession)
    key_counts = rows.groupBy(key).count()
    row_count, hot_keys = key_counts.agg(
        F.sum("count"), F.collect_list(F.when(is_hot, F.col(key)))
    ).first()
    return row_count or 0, hot_keys


def read_in_bounded_splits(table: DataFrame, factor: int = 1) -> DataFrame:
    """Read a table returned by `materialize` with about `factor` times the target rows per task.

    Spark splits files by compressed size, but gives every scan about one task per core. Assigning
    the files round-robin to several scans therefore produces smaller tasks without a shuffle.
    """
    spark = table.sparkSession
    files = sorted(map(unquote, table.inputFiles()))
    rows_per_scan = (
        factor * get_rows_per_task(spark) * spark.sparkContext.defaultParallelism
    )
    num_scans = min(len(files), ceil(table.count() / rows_per_scan))
    if num_scans <= 1:
        return table
    reader = spark.read.schema(table.schema)
    return union_all(reader.parquet(*files[i::num_scans]) for i in range(num_scans))
