"""Join helpers that reduce shuffle cost and handle skew in large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.operators.partitioning import is_large, get_row_count_and_hot_keys, spread
from netcord.workspace import materialize

SHORTLIST_FACTOR = 4
# Ids are at most 50 characters long, so this many keys take tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def prepare_for_skew_join(aggregate: DataFrame) -> DataFrame:
    """Rebalance an aggregate before joining it on its grouping key to a possibly skewed table.

    Adaptive query execution (AQE) only splits a skewed join if both sides come directly from a
    shuffle, and it would otherwise reuse the aggregate's partitioning.
    """
    return aggregate.hint("rebalance")


def broadcast_if_small(lookup: DataFrame) -> DataFrame:
    """Materialize a narrow lookup table and add a broadcast hint if it is small enough.

    Larger tables fall back to a shuffle join, where AQE can split a hot key.
    """
    lookup = materialize(lookup)
    return F.broadcast(lookup) if lookup.count() <= MAX_BROADCAST_KEYS else lookup


def try_broadcast_keys(keys: DataFrame) -> DataFrame | None:
    """Collect the keys and return them with a broadcast hint, or None if there are too many."""
    collected = keys.limit(MAX_BROADCAST_KEYS + 1).toArrow()
    if len(collected) > MAX_BROADCAST_KEYS:
        return None
    return F.broadcast(keys.sparkSession.createDataFrame(collected, keys.schema))


def prefilter(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter `rows` by `keys` with a broadcast semi join, avoiding a shuffle of `rows`.

    If there are too many keys to broadcast, `rows` is returned unfiltered.
    """
    broadcast_keys = try_broadcast_keys(keys.distinct())
    return (
        rows
        if broadcast_keys is None
        else rows.join(broadcast_keys, keys.columns, "semi")
    )


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left join to a narrow lookup table with unique keys, keeping task size bounded.

    AQE leaves a hot key in one task until it reaches hundreds of megabytes compressed. For large
    inputs, rows with a hot or null key therefore skip the shuffle and use a broadcast join. Both
    sides are scanned several times, so they should be materialized.
    """
    if not is_large(rows.sparkSession, rows.count()):
        return rows.join(lookup, key, "left")
    if lookup.count() <= MAX_BROADCAST_KEYS:
        return rows.join(F.broadcast(lookup), key, "left")
    row_count, hot_keys = get_row_count_and_hot_keys(rows, key)
    is_hot_or_null = F.isnull(key) | F.col(key).isin(hot_keys)
    broadcast_joined = rows.filter(is_hot_or_null).join(
        F.broadcast(lookup.filter(F.col(key).isin(hot_keys))), key, "left"
    )
    return (
        spread(rows.filter(~is_hot_or_null), row_count, key)
        .join(lookup, key, "left")
        .unionByName(broadcast_joined)
    )


def top_k_join(
    rows: DataFrame, lookup: DataFrame, on: str, order: Sequence[str], k: int
) -> DataFrame:
    """Return the first `k` rows of an inner join by ascending, non-null `order`.

    If the top candidate rows yield at least `k` matches, the last match's sort key is an upper
    bound that is pushed down to the scan. Otherwise all rows are joined, so the result is exact
    either way.
    """
    candidates = rows.orderBy(*order).limit(SHORTLIST_FACTOR * k).join(lookup, on)
    match_count, upper_bound = candidates.agg(
        F.count("*"), F.max(F.struct(*order))
    ).first()
    if upper_bound and match_count >= k:
        within_bound = F.col(order[-1]) <= upper_bound[-1]
        for name, bound in reversed(list(zip(order[:-1], upper_bound))):
            within_bound = (F.col(name) <= bound) & (
                (F.col(name) < bound) | within_bound
            )
        rows = rows.filter(within_bound)
    return rows.join(lookup, on).orderBy(*order).limit(k)
