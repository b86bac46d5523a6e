"""Numeric helpers for ranking metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def exact_mean(total: Column, count: Column, decimals: int) -> Column:
    """Return `total / count` to `decimals` places, rounding half away from zero.

    Uses decimal division because floating-point error can put an exact tie just below the midpoint.
    """
    quotient = total.cast("decimal(19, 0)") / count.cast("decimal(19, 0)")
    return F.round(quotient, decimals).cast("double")


def subtract_as_bigint(minuend: Column, subtrahend: Column) -> Column:
    """Subtract two int columns as bigint to avoid overflow."""
    return minuend.cast("bigint") - subtrahend


def log_scale(value: Column) -> Column:
    """Return ln(1 + value), clamping negative inputs to 0 and preserving nulls."""
    return F.log1p(F.when(value < 0, 0).otherwise(value))
