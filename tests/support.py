"""Helpers for writing small test tables, running jobs on them and comparing results."""

import inspect
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from netcord import Store
from netcord.schema import FEED_NAMES, STORED_TABLES, get_schema
from netcord.streaming.landing import read_landing

SCHEMAS = {name: get_schema(name) for name in (*STORED_TABLES, *FEED_NAMES)}


class ConcurrentJobRunner:
    """Runs jobs concurrently, since single-threaded query planning dominates on small tables.

    `runs[job]` returns the job's result as an Arrow table, or re-raises its exception.
    """

    def __init__(self, spark, jobs, source, output_root):
        self._outputs = output_root
        with ThreadPoolExecutor(6) as pool:
            self._results = {
                job: pool.submit(self._run, spark, job, source) for job in jobs
            }

    def __getitem__(self, job):
        return self._results[job].result()

    def output(self, job):
        """Return the job's output directory."""
        return str(self._outputs / job.__name__)

    def _run(self, spark, job, source):
        has_output = "output" in inspect.signature(job).parameters
        return job(
            spark, source, **({"output": self.output(job)} if has_output else {})
        ).toArrow()


class StreamingJobRunner:
    """Writes one landing file at a time and runs a streaming job until the file is processed."""

    def __init__(self, spark, folder, table, job):
        self.table = table
        self.job = job
        self.folder = folder
        (folder / "landing").mkdir()
        self.stream = read_landing(spark, str(folder / "landing"), get_schema(table))
        self.store = Store(spark, str(folder / "store"))
        self.count = 0

    def land(self, *rows):
        write_table(self.folder / "landing" / f"{self.count}.parquet", self.table, rows)
        self.count += 1
        self.run()

    def run(self):
        self.job(self.stream, self.store.root).trigger(
            availableNow=True
        ).start().awaitTermination()

    def forget_last_batch(self):
        """Simulate a crash after the store commit but before Spark's checkpoint commit."""
        for commit_file in self.folder.glob(
            f"store/_streams/*/commits/*{self.count - 1}*"
        ):
            commit_file.unlink()


def write_table(path, name, rows):
    schema = to_arrow_schema(SCHEMAS[name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_export(folder, tables):
    for name in SCHEMAS:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def query_duckdb(folder, statement):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def fetch_time(day, hour=0):
    """Return a UTC fetch timestamp in February 2025."""
    return datetime(2025, 2, day, hour, tzinfo=timezone.utc)


def to_records(result):
    """Return the rows of a DataFrame or Arrow table as dicts."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def to_tuples(result):
    return [tuple(row.values()) for row in to_records(result)]


def assert_rows(result, expected):
    """Assert rows match in any order. Expected rows are tuples or dicts with all result columns."""
    columns = result.schema.names
    actual_counts = Counter(to_tuples(result))
    expected_counts = Counter(
        tuple(row[name] for name in columns) if isinstance(row, dict) else row
        for row in expected
    )
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not extra and not missing, f"unexpected: {extra[:5]}\nmissing: {missing[:5]}"


def get_scanned_files(df):
    """Return the distinct source file paths of a DataFrame's rows."""
    return {path for (path,) in df.select("_metadata.file_path").distinct().collect()}
