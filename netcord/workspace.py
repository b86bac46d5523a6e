"""Materialize intermediate tables to shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession

from netcord.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SCOPE: ContextVar[ExitStack | None] = ContextVar("scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="netcord-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/netcord-{label}-{uuid4().hex}"


def materialize(rows: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write `rows` to the shared directory, at most `rows_per_file` per file, and read them back.

    This truncates lineage and, unlike a checkpoint, preserves column pruning and accurate size
    statistics for join planning. The output is deleted when the enclosing `scratch_scope` exits,
    or at application exit if there is none.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "step")
    fs, scope = FileSystem(spark, path), _SCOPE.get()
    if scope:
        scope.callback(fs.remove, path)
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    rows.write.options(**options).parquet(path)
    if not scope:
        fs.remove_at_exit(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return the `metrics` aggregates over the written rows.

    `DataFrame.observe` would save a small job, but in Spark 4.1 it leaves the session
    unserializable, which breaks MLlib models that are fitted in it afterwards.
    """
    materialized_df = materialize(rows)
    return materialized_df, dict(
        zip(metrics, materialized_df.agg(*metrics.values()).first())
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete data this thread materialized in the block. Long-running streams need this."""
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a dedicated `scratch_scope`."""
    with scratch_scope():
        yield materialize(rows)
