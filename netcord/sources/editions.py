"""Publish plain Parquet directories that any tool can read, archiving the versions they replace."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import SparkSession

from netcord.sources.filesystem import FileSystem

PREVIOUS_VERSIONS_DIR = "_earlier"


@contextmanager
def new_edition(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield a staging directory whose entries replace the matching entries in `output` on exit.

    If the block raises, the output is unchanged. Replaced entries are archived in
    `<output>/_earlier/<time>` so they can be restored.
    """
    if not output:
        raise ValueError("The output location is not set")
    fs = FileSystem(spark, output)
    version = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid4().hex}"
    staging = f"{output}/draft-{version}"
    archive = f"{output}/{PREVIOUS_VERSIONS_DIR}/{version}"
    try:
        yield staging
        for path in fs.list_paths(staging):
            name = path.rpartition("/")[2]
            if fs.exists(f"{output}/{name}"):
                fs.make_folder(archive)
                fs.rename(f"{output}/{name}", f"{archive}/{name}")
            fs.rename(path, f"{output}/{name}")
    finally:
        fs.remove(staging)
