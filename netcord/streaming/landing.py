"""Read landing directories as streams and replay stored tables into them in batches."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from netcord.sources.feed_files import stream_jsonl, build_landing_reader, write_jsonl
from netcord.sources.filesystem import FileSystem
from netcord.workspace import new_temp_path


def read_landing(
    spark: SparkSession, folder: str, schema: StructType, max_bytes: int | None = None
) -> DataFrame:
    """Recursively stream Parquet files from `folder`, about `max_bytes` per micro-batch if set."""
    return build_landing_reader(spark, max_bytes).schema(schema).parquet(folder)


def land_in_batches(
    df: DataFrame, num_batches: int, as_json: bool = False
) -> Iterator[DataFrame]:
    """Replay `df` into a new landing directory in batches, yielding its stream after each batch.

    Rows are assigned round-robin, so they arrive out of order and duplicates of a document arrive
    in different batches. Files are written as Parquet, or as JSON Lines feed documents if `as_json`
    is set. The directory is deleted when the application exits.
    """
    spark = df.sparkSession
    root = new_temp_path(spark, "deliveries")
    fs = FileSystem(spark, root)
    fs.make_folder(f"{root}/landed")
    fs.remove_at_exit(root)
    batched_df = df.withColumn(
        "instalment", F.monotonically_increasing_id() % num_batches
    )
    if as_json:
        write_jsonl(batched_df, f"{root}/waiting", "instalment")
        stream_df = stream_jsonl(spark, f"{root}/landed")
    else:
        batched_df.write.partitionBy("instalment").parquet(f"{root}/waiting")
        stream_df = read_landing(spark, f"{root}/landed", df.schema)
    for batch_index in range(num_batches):
        staging_path = f"{root}/waiting/instalment={batch_index}"
        if fs.exists(staging_path):
            fs.rename(staging_path, f"{root}/landed/{batch_index}")
        yield stream_df
