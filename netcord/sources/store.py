"""A Parquet table store with atomic multi-table commits.

Spark's overwrite mode deletes a table before writing its replacement, and appends become visible
one file at a time. To avoid both, each write goes to a new directory. A small versioned manifest
then records the writes that make up each table and which of their files have since been replaced:

    <root>/<table>/write=<id>/[<partition>/]part-*.parquet
    <root>/_manifests/<version>.json

A job that stops before committing its manifest has no visible effect. Files are never modified or
deleted, so readers get snapshot isolation. Only one process may write to a store at a time.
"""

from __future__ import annotations

import json
import threading
from bisect import bisect_left
from collections.abc import Callable, Sequence
from os import PathLike, fspath
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from netcord.operators.partitioning import spread
from netcord.schema import Layout
from netcord.sources.filesystem import FileSystem
from netcord.sources.layout import rebalance_partitions, write_arranged

# Partition-style directory names let Spark read a table's writes as one dataset and prune the rest.
_WRITE = "write"

_COMMIT_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """The requested table does not exist in the store or source."""


class ConcurrentWriteError(RuntimeError):
    """Another transaction already committed changes to a table that this transaction modified."""


class Store:
    """A collection of versioned tables stored under `root`."""

    def __init__(self, spark: SparkSession, root: str | PathLike):
        if not root:
            raise ValueError("The store location is not set")
        self.spark = spark
        self.files = FileSystem(spark, fspath(root))
        self.root = self.files.qualify(fspath(root))

    def exists(self) -> bool:
        return self.files.exists(self.manifest_path(1))

    def manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:010d}.json"

    def version(self) -> int:
        """Return the number of commits, using binary search because streams commit frequently."""

        def is_missing(version: int) -> bool:
            return not self.files.exists(self.manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def snapshot(self) -> Snapshot:
        return Snapshot(self)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        return self.snapshot().read(name, schema)

    def transaction(self) -> Transaction:
        return Transaction(self)


class Snapshot:
    """A consistent view of all tables in a store as of one commit.

    `marks` holds small JSON metadata values, such as stream progress, committed with the tables.
    """

    def __init__(self, store: Store):
        self.store = store
        self.version = store.version()
        manifest = {"tables": {}, "marks": {}}
        if self.version:
            manifest = json.loads(
                store.files.read_text(store.manifest_path(self.version))
            )
        self.tables: dict[str, dict] = manifest["tables"]
        self.marks: dict[str, Any] = manifest["marks"]

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self._entry(name)["schema"])

    def layout(self, name: str) -> Layout:
        return Layout(*self._entry(name)["layout"])

    def paths(self, name: str) -> list[str]:
        return [
            self._folder(name, write_id) for write_id in self._entry(name)["writes"]
        ]

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Columns in `schema` that are missing from a file are read as null."""
        return self._scan(
            name, self._entry(name)["writes"], schema or self.schema(name)
        )

    def obsolete_folders(self) -> list[str]:
        """List the replaced or uncommitted write directories that this snapshot does not reference.

        They are safe to delete when no job is writing and no reader is using an older snapshot.
        """
        referenced_paths = {path for name in self.tables for path in self.paths(name)}
        fs, root = self.store.files, self.store.root
        all_paths = {
            path for name in self.tables for path in fs.list_paths(f"{root}/{name}")
        }
        return sorted(all_paths - referenced_paths)

    def _entry(self, name: str) -> dict:
        if name not in self.tables:
            raise MissingTableError(
                f"No table {name!r} in the store at {self.store.root}"
            )
        return self.tables[name]

    def _folder(self, name: str, write_id: str) -> str:
        return f"{self.store.root}/{name}/{_WRITE}={write_id}"

    def _scan(
        self, name: str, writes: dict[str, list[str]], schema: StructType
    ) -> DataFrame:
        """Read the given writes. `writes` maps each write ID to the replaced files to exclude."""
        spark = self.store.spark
        if not writes:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return spark.range(0).select(null_columns)
        df = (
            spark.read.schema(StructType([*schema, StructField(_WRITE, StringType())]))
            .option("basePath", f"{self.store.root}/{name}")
            .parquet(*(self._folder(name, write_id) for write_id in writes))
        )
        if replaced_files := [file for files in writes.values() for file in files]:
            df = df.filter(~_is_from_files(replaced_files))
        return df.select(schema.names)


class Transaction(Snapshot):
    """A snapshot with staged writes that are invisible to other readers until `commit`.

    When used as a context manager, it commits on exit unless the block raises.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self._tables_before = dict(self.tables)
        self._marks_before = dict(self.marks)

    def __enter__(self) -> Transaction:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is None:
            self.commit()

    def create(self, name: str, schema: StructType, layout: Layout = Layout()) -> None:
        """Create an empty table if it does not exist. All later writes use its layout."""
        entry = {"schema": schema.jsonValue(), "layout": list(layout), "writes": {}}
        self.tables.setdefault(name, entry)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, keeping its declared schema if the columns match."""
        self.create(name, rows.schema)
        writes = self._write(name, rebalance_partitions(rows, self.layout(name)))
        schemas_match = self.schema(name).simpleString() == rows.schema.simpleString()
        self._point(name, self.schema(name) if schemas_match else rows.schema, writes)

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows without rewriting existing files."""
        self.create(name, rows.schema)
        writes = self._write(name, rebalance_partitions(rows, self.layout(name)))
        self._point(
            name, self._widened(name, rows), self.tables[name]["writes"] | writes
        )

    def last_append(self, name: str) -> DataFrame:
        """Return the rows from the table's latest write."""
        writes = list(self._entry(name)["writes"].items())
        return self._scan(name, dict(writes[-1:]), self.schema(name))

    def merge(
        self,
        name: str,
        updates_df: DataFrame,
        key: Sequence[str],
        deduplicate: Callable[[DataFrame], DataFrame],
        is_reduced: bool = False,
    ) -> None:
        """Upsert `updates_df` into a table. `deduplicate` must reduce any input to one row per key.

        Files with no updated keys are kept. The rest are rewritten and range-partitioned by key, so
        later updates to nearby keys, such as recent dates, still affect few files. `updates_df` is
        read several times and should be materialized. Set `is_reduced` if it has only a few rows
        per key, to skip the shuffle that pre-aggregates hot keys.
        """
        self.create(name, updates_df.schema)
        schema = self._widened(name, updates_df)
        target_df = self.read(name, schema)
        writes = self.tables[name]["writes"]
        write_stats = _find_affected_files(target_df, updates_df, key) if writes else []
        df = updates_df if is_reduced else deduplicate(updates_df)
        if affected_files := [file for stats in write_stats for file in stats.files]:
            df = target_df.filter(_is_from_files(affected_files)).unionByName(df)
        retained = {
            s.write: writes[s.write] + sorted(s.files)
            for s in write_stats
            if not s.is_spent
        }
        row_count = updates_df.count() + sum(
            stats.touched_rows for stats in write_stats
        )
        merged_df = deduplicate(spread(df, row_count, *key, by_range=True))
        self._point(name, schema, retained | self._write(name, merged_df))

    def compact(self, name: str, last: int) -> None:
        """Compact the table's most recent `last` writes into one write with evenly sized files."""
        writes = list(self._entry(name)["writes"].items())
        schema = self.schema(name)
        df = self._scan(name, dict(writes[-last:]), schema).hint("rebalance")
        compacted_write = self._write(name, rebalance_partitions(df, self.layout(name)))
        self._point(name, schema, dict(writes[:-last]) | compacted_write)

    def commit(self) -> None:
        """Commit all writes atomically, preserving concurrent commits to other tables."""
        tables = _get_changed_entries(self._tables_before, self.tables)
        marks = _get_changed_entries(self._marks_before, self.marks)
        if not tables and not marks:
            return
        with _COMMIT_LOCK:
            latest = self.store.snapshot()
            conflicts = (
                tables.keys()
                & _get_changed_entries(self._tables_before, latest.tables).keys()
            )
            if conflicts:
                raise ConcurrentWriteError(
                    f"Changed by another writer: {sorted(conflicts)}"
                )
            manifest = {"tables": latest.tables | tables, "marks": latest.marks | marks}
            manifest_path = self.store.manifest_path(latest.version + 1)
            temp_path = f"{manifest_path}.{uuid4().hex}.draft"
            self.store.files.create_text(temp_path, json.dumps(manifest))
            self.store.files.rename(temp_path, manifest_path)

    def _widened(self, name: str, rows: DataFrame) -> StructType:
        """Return the table schema plus new columns in `rows`, nullable since old rows lack them."""
        schema = self.schema(name)
        new_fields = [
            field
            for field in rows.schema.toNullable()
            if field.name not in schema.names
        ]
        return StructType(schema.fields + new_fields)

    def _write(self, name: str, rows: DataFrame) -> dict[str, list[str]]:
        write_id = uuid4().hex
        write_arranged(rows, self.layout(name), self._folder(name, write_id))
        return {write_id: []}

    def _point(
        self, name: str, schema: StructType, writes: dict[str, list[str]]
    ) -> None:
        self.tables[name] = self.tables[name] | {
            "schema": schema.jsonValue(),
            "writes": writes,
        }


def _get_changed_entries(before: dict, after: dict) -> dict:
    return {name: value for name, value in after.items() if before.get(name) != value}


def _is_from_files(files: Sequence[str]) -> Column:
    """Build a predicate matching rows from `files`. Spark evaluates it before opening any file."""
    return _relative_file_path("_metadata.file_path").isin(files)


def _relative_file_path(path: str) -> Column:
    """Extract `<parent directory>/<file name>`, which is unique within a table."""
    return F.substring_index(path, "/", -2)


def _find_affected_files(
    target_df: DataFrame, updates_df: DataFrame, key: Sequence[str]
) -> list[Row]:
    """Find the files that contain updated keys, returning one row per non-empty write.

    Each row has the affected `files`, their total row count (`touched_rows`), and whether all of
    the write's remaining files are affected (`is_spent`).
    """
    updated_keys_df = (
        updates_df.select(*key).distinct().withColumn("is_hit", F.lit(True))
    )
    return (
        target_df.select(*key, "_metadata.file_path")
        .join(updated_keys_df, list(key), "left")
        .groupBy("file_path")
        .agg((F.count("is_hit") > 0).alias("is_hit"), F.count("*").alias("size"))
        .groupBy(
            F.regexp_extract("file_path", rf".*/{_WRITE}=(\w+)/", 1).alias("write")
        )
        .agg(
            F.collect_list(
                F.when(F.col("is_hit"), _relative_file_path("file_path"))
            ).alias("files"),
            F.expr("sum(IF(is_hit, size, 0)) AS touched_rows"),
            F.every("is_hit").alias("is_spent"),
        )
        .collect()
    )
