"""Deterministic sampling for model fitting, without sorting or shuffling the full table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deterministic_uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is stable across task retries."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def bounded_sample(df: DataFrame, fraction: Column | float, limit: int) -> DataFrame:
    """Sample about `fraction` of the distinct rows, up to `limit`, in a fixed pseudorandom order.

    Choose `fraction` so that about `limit` rows pass the filter. Each task then emits only its
    portion of the sample.
    """
    random_value = deterministic_uniform(*df.columns)
    return (
        df.filter(random_value < fraction)
        .distinct()
        .orderBy(random_value / fraction)
        .limit(limit)
    )
