"""Resolve dependencies between batches of a table with a self-referencing foreign key.

A rejected batch provides no keys, so its rejection can cascade to later batches. The cascade is
inherently sequential, and resolving it with iterative joins would take one pass per dependency in
the chain. Instead, documents are range-partitioned into blocks that are replayed in parallel. A
block is replayed again only if the keys that other blocks provide to it have changed.

`references` has columns (fetched_at, doc_id, key, uses) and `providers` has (fetched_at, doc_id,
key). A document is loaded, and provides its keys, only if all of its references resolve.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.operators.joins import prepare_for_skew_join
from netcord.operators.ordered import assign_range_blocks
from netcord.operators.selection import union_all
from netcord.schema import DOCUMENT_ORDER
from netcord.workspace import materialize


def find_unresolved_references(
    references: DataFrame, providers: DataFrame
) -> DataFrame:
    """Count references to keys that no earlier loaded document provides, as (doc_id, uses)."""
    events, num_blocks = _build_dependency_events(references, providers)
    if num_blocks <= 1:
        return _replay_blocks(events)

    events = materialize(_drop_resolved_references(events))
    references = events.filter("uses > 0")
    providers = events.filter("uses = 0")
    # Only cross-block dependencies are checked between passes.
    required_keys = references.select("block", "key").distinct()
    assumed_keys = materialize(
        _filter_by_earlier_blocks(required_keys, providers, "semi")
    )
    active_providers = providers.join(assumed_keys, "key", "semi")
    events_to_replay, outcomes = events, []
    while True:
        resolved = assumed_keys.withColumn("is_need", F.lit(True))
        pending_events = events_to_replay.withColumn("is_need", F.col("uses") > 0).join(
            resolved, resolved.columns, "anti"
        )
        outcomes.append(materialize(_replay_blocks(pending_events)))
        active_providers = materialize(
            active_providers.join(outcomes[-1], "doc_id", "anti")
        )
        (stale_blocks,) = (
            _filter_by_earlier_blocks(assumed_keys, active_providers, "anti")
            .agg(F.collect_set("block"))
            .first()
        )
        if not stale_blocks:
            # Unresolved counts never decrease, so the maximum is a document's latest result.
            return (
                union_all(outcomes).groupBy("doc_id").agg(F.max("uses").alias("uses"))
            )
        assumed_keys = materialize(
            _filter_by_earlier_blocks(assumed_keys, active_providers, "semi")
        )
        events_to_replay = events.filter(F.col("block").isin(stale_blocks))


def find_blocked_documents(references: DataFrame, providers: DataFrame) -> DataFrame:
    """Return the doc_id of documents that cannot load in any order, e.g. circular dependencies."""
    while True:
        events, num_blocks = _build_dependency_events(references, providers)
        blocked_docs = materialize(
            events.groupBy("block").applyInArrow(
                _resolve_block_dependencies, "doc_id bigint"
            )
        )
        if num_blocks <= 1:
            return blocked_docs
        references = events.filter("uses > 0").drop("block")
        providers = events.filter("uses = 0")
        references = references.join(blocked_docs, "doc_id", "semi")
        loaded_keys = providers.join(blocked_docs, "doc_id", "anti")
        if references.join(loaded_keys, "key", "semi").isEmpty():
            return blocked_docs
        references = references.join(loaded_keys, "key", "anti")
        providers = providers.join(blocked_docs, "doc_id", "semi").drop("block")


def _build_dependency_events(
    references: DataFrame, providers: DataFrame
) -> tuple[DataFrame, int]:
    """Union references with their providers and assign blocks. Provider events have uses = 0."""
    matched_providers = providers.join(
        prepare_for_skew_join(references.select("key").distinct()), "key", "semi"
    )
    events = materialize(
        references.unionByName(matched_providers.withColumn("uses", F.lit(0)))
    )
    return assign_range_blocks(events, DOCUMENT_ORDER)


def _drop_resolved_references(events: DataFrame) -> DataFrame:
    """Drop references resolved by an earlier document that has no dependencies of its own."""
    references = events.filter("uses > 0")
    providers = events.filter("uses = 0")
    guaranteed_keys = (
        providers.join(references, "doc_id", "anti")
        .groupBy(F.col("key").alias("sure_key"))
        .agg(F.min(F.struct(*DOCUMENT_ORDER)).alias("since"))
    )
    is_resolved = F.expr("key = sure_key AND since < struct(fetched_at, doc_id)")
    return references.join(
        prepare_for_skew_join(guaranteed_keys), is_resolved, "anti"
    ).unionByName(providers)


def _filter_by_earlier_blocks(
    required_keys: DataFrame, providers: DataFrame, how: str
) -> DataFrame:
    """Return the (block, key) pairs with ('semi') or without ('anti') an earlier provider block."""
    first_blocks = (
        providers.groupBy("key").min("block").toDF("supplied_key", "first_block")
    )
    return required_keys.join(
        first_blocks, F.expr("key = supplied_key AND first_block < block"), how
    )


def _replay_blocks(events: DataFrame) -> DataFrame:
    return events.groupBy("block").applyInArrow(
        _replay_block, "doc_id bigint, uses bigint"
    )


def _replay_block(block: pa.Table) -> pa.Table:
    """Replay a block's documents in order and count their unresolved references."""
    known_keys, unresolved_counts = set(), {}
    sorted_block = block.sort_by([(name, "ascending") for name in DOCUMENT_ORDER])
    for doc_id, doc_events in groupby(_iter_events(sorted_block), itemgetter(0)):
        key_counts = [(key, ref_count) for _, key, ref_count in doc_events]
        if num_unresolved := sum(
            ref_count for key, ref_count in key_counts if key not in known_keys
        ):
            unresolved_counts[doc_id] = num_unresolved
        else:
            known_keys.update(key for key, _ in key_counts)
    return pa.table(
        [
            pa.array(x, pa.int64())
            for x in (unresolved_counts, unresolved_counts.values())
        ],
        ["doc_id", "uses"],
    )


def _resolve_block_dependencies(block: pa.Table) -> pa.Table:
    """Resolve a block's documents in topological order and return those that remain blocked."""
    unresolved_counts = Counter()
    dependents = defaultdict(list)
    provided_keys = defaultdict(list)
    for doc_id, key, ref_count in _iter_events(block):
        if ref_count:
            unresolved_counts[doc_id] += 1
            dependents[key].append(doc_id)
        else:
            provided_keys[doc_id].append(key)
    ready = [doc_id for doc_id in provided_keys if doc_id not in unresolved_counts]
    while ready:
        for key in provided_keys[ready.pop()]:
            for doc_id in dependents.pop(key, ()):
                unresolved_counts[doc_id] -= 1
                if not unresolved_counts[doc_id]:
                    ready.append(doc_id)
    return pa.table({"doc_id": pa.array(list(+unresolved_counts), pa.int64())})


def _iter_events(events: pa.Table) -> zip:
    return zip(*(events[name].to_pylist() for name in ("doc_id", "key", "uses")))
