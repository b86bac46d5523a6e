"""Read and write feed documents as files: one response per file, or many per JSON Lines file."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from netcord.schema import FEED_SCHEMA
from netcord.sources.filesystem import FileSystem

_JSONL_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"}
_JSONL_READ_OPTIONS = _JSONL_OPTIONS | {"mode": "FAILFAST", "maxStringLen": 2**31 - 1}
_RESPONSE_READ_OPTIONS = {"recursiveFileLookup": True, "pathGlobFilter": "*.json"}
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def write_jsonl(documents_df: DataFrame, folder: str, *partition_by: str) -> None:
    """Append documents to `folder` as UTF-8 JSON Lines, one {doc_id, fetched_at, body} per line.

    Bodies are stored as strings and round-trip unchanged, even if they are not valid JSON. Null
    bodies are written as empty strings. Storing many responses per file avoids the small files
    problem.
    """
    df = documents_df.select(*FEED_SCHEMA.names, *partition_by).fillna({"body": ""})
    df.write.mode("append").partitionBy(*partition_by).options(**_JSONL_OPTIONS).json(
        folder
    )


def read_bundles(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON Lines feed. Corrupt bodies are kept as text, but malformed lines are errors."""
    return spark.read.schema(FEED_SCHEMA).options(**_JSONL_READ_OPTIONS).json(folder)


def stream_jsonl(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Stream incoming JSON Lines files, parsing them as `read_bundles` does."""
    reader = build_landing_reader(spark, max_bytes).schema(FEED_SCHEMA)
    return reader.options(**_JSONL_READ_OPTIONS).json(folder)


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read a feed from `<doc_id>.json` files, each containing one raw response.

    `fetched_at` is the file's modification time. Invalid UTF-8 content produces a null body.
    """
    files_df = (
        spark.read.format("binaryFile").options(**_RESPONSE_READ_OPTIONS).load(folder)
    )
    return _files_to_documents(files_df).unionByName(
        read_empty_responses(spark, folder)
    )


def stream_responses(
    spark: SparkSession, folder: str, max_bytes: int | None = None
) -> DataFrame:
    """Streaming version of `read_responses`. Skips empty files; see `read_empty_responses`."""
    reader = (
        build_landing_reader(spark, max_bytes)
        .format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
    )
    return _files_to_documents(reader.options(**_RESPONSE_READ_OPTIONS).load(folder))


def read_empty_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Return documents for zero-byte files, which Spark lists but produces no rows for."""
    empty_files = FileSystem(spark, folder).empty_files(folder)
    mtimes = {path: mtime for path, mtime in empty_files if path.endswith(".json")}
    arrow_table = pa.table({"path": list(mtimes), "millis": list(mtimes.values())})
    files_df = spark.createDataFrame(arrow_table, "path string, millis bigint")
    return _files_to_documents(
        files_df.selectExpr(
            "path", "timestamp_millis(millis) AS modificationTime", "'' AS content"
        )
    )


def build_landing_reader(
    spark: SparkSession, max_bytes: int | None = None
) -> DataStreamReader:
    """Build a recursive file stream reader that reads about `max_bytes` per micro-batch, if set."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return reader.option("maxBytesPerTrigger", max_bytes) if max_bytes else reader


def _files_to_documents(files_df: DataFrame) -> DataFrame:
    doc_id = F.regexp_extract("path", r"/(\d+)\.json$", 1).try_cast("bigint")
    filename_error = F.raise_error(
        F.concat(F.lit("Expected <doc_id>.json, found "), "path")
    )
    return files_df.select(
        F.coalesce(doc_id, filename_error).alias("doc_id"),
        F.col("modificationTime").alias("fetched_at"),
        F.try_validate_utf8(F.col("content").cast("string")).alias("body"),
    )
