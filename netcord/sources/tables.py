"""Access to the source tables and feeds used by all reports and jobs."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Mapping
from functools import cache
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netcord.concurrency import map_concurrently
from netcord.schema import FEED_NAMES, STORED_TABLES, TableSpec, get_schema
from netcord.sources.store import MissingTableError, Snapshot, Store
from netcord.workspace import new_temp_path

_VIEW_LOCK = threading.Lock()


class Tables:
    """A collection of lazily loaded DataFrames, keyed by table name: `tables["venues"]`."""

    def __init__(self, names: Iterable[str], read_table: Callable[[str], DataFrame]):
        self.names = frozenset(names)
        self._read = cache(read_table)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise MissingTableError(
                f"No table {name!r} in the source, only {sorted(self.names)}"
            )
        return self._read(name)

    @classmethod
    def of(cls, **dataframes: DataFrame) -> Tables:
        """Create a collection from existing DataFrames, such as catalog tables."""
        return cls(dataframes, dataframes.__getitem__)

    @classmethod
    def in_snapshot(cls, snapshot: Snapshot) -> Tables:
        """Return a snapshot's tables, omitting lineage columns from the six declared tables."""

        def read_table(name: str) -> DataFrame:
            return snapshot.read(
                name, get_schema(name) if name in STORED_TABLES else None
            )

        return cls(snapshot.tables, read_table)

    def replacing(self, **dataframes: DataFrame) -> Tables:
        """Return a copy with tables replaced or added, such as rankings filtered to one year."""
        return self.overlaid(Tables.of(**dataframes))

    def overlaid(self, other: Tables) -> Tables:
        """Merge two collections, with `other` taking precedence on name conflicts."""
        names = self.names | other.names
        return Tables(
            names, lambda name: other[name] if name in other.names else self[name]
        )


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open a store at its latest commit, or an export directory of `<name>.parquet` tables."""
    if isinstance(source, Tables):
        return source
    if not source:
        raise ValueError("The source location is not set")
    store = Store(spark, source)
    if store.exists():
        return Tables.in_snapshot(store.snapshot())

    candidates = {
        name: f"{store.root}/{name}.parquet" for name in (*STORED_TABLES, *FEED_NAMES)
    }
    paths = {
        name: path for name, path in candidates.items() if store.files.exists(path)
    }
    if not paths:
        raise MissingTableError(f"Found neither a store nor any table at {source}")

    def read_table(name: str) -> DataFrame:
        # Restore the declared column order, since Spark puts partition columns last.
        schema = get_schema(name)
        return spark.read.schema(schema).parquet(paths[name]).selectExpr(schema.names)

    return Tables(paths, read_table)


def get_output_store(spark: SparkSession, root: str | None) -> Store:
    """Return the store at `root`, or a new store in the shared directory if `root` is None."""
    return Store(spark, new_temp_path(spark, "store") if root is None else root)


def working_copy(tables: Tables, specs: Iterable[TableSpec], store: Store) -> Store:
    """Copy any missing tables into `store` using their declared layouts, and return the store.

    The copies are independent, so later changes to the source do not affect them.
    """
    with store.transaction() as transaction:

        def copy_table(spec: TableSpec) -> None:
            transaction.create(spec.name, spec.schema, spec.layout)
            transaction.append(
                spec.name, tables[spec.name].selectExpr(spec.column_names)
            )

        missing_specs = [spec for spec in specs if spec.name not in transaction.tables]
        map_concurrently(store.spark, copy_table, missing_specs)
    return store


def with_name_collation(tables: Tables, collation: str = "UNICODE_CI_AI") -> Tables:
    """Apply a collation for comparing, grouping and sorting non-key string columns.

    The default is case- and accent-insensitive. Primary and foreign keys still compare exactly, so
    joins are unaffected.
    """

    def read_table(name: str) -> DataFrame:
        columns = STORED_TABLES[name].columns[1:] if name in STORED_TABLES else ()
        names = [
            c.name for c in columns if c.data_type == "string" and not c.parent_table
        ]
        return tables[name].withColumns(
            {column: F.collate(column, collation) for column in names}
        )

    return Tables(tables.names, read_table)


def run_sql(
    spark: SparkSession,
    source: Source,
    statement: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register the source tables as temporary views under their names and run a SQL statement.

    `:name` parameters are bound as values, so their contents are never interpreted as SQL.
    """
    tables = open_tables(spark, source)
    # Views are session-scoped and resolved right after parsing, so hold the lock until then.
    with _VIEW_LOCK:
        for name in tables.names:
            tables[name].createOrReplaceTempView(name)
        return spark.sql(statement, args=dict(parameters or {}))
