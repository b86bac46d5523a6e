"""SparkSession builder and the default settings used by the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings only tune speed and memory usage; they never affect results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Parsing 1 MB of compressed JSON takes seconds, so small shuffles still need many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A load compiles more classes than the default cache size of 100, and later loads reuse them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Capturing a Python call site for every Column call makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with `settings`. Recommended defaults apply only to new sessions."""
    defaults = {} if SparkSession.getActiveSession() else RECOMMENDED_SETTINGS
    return SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()
