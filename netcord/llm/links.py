"""Shared similarity join helpers: collapse exact duplicates before the join, expand them after.

Matching pairs are never shuffled. The task that verifies them emits a link count and one
representative (anchor) per item, which is enough to compute link totals and connected components.

Large groups of near duplicates are split into blocks and verified one block pair at a time. Items
within half the distance threshold of a common point form a core: by the triangle inequality they
are all linked, so their links are counted without comparison. Core blocks have negative ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcord.operators.components import connected_components
from netcord.operators.joins import prepare_for_skew_join
from netcord.workspace import materialize

LINK_SUMMARY_SCHEMA = "id long, links long, anchor long"


def collapse_exact_duplicates(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate `items(id, fingerprint, content)`, returning members and distinct contents.

    Members are (id, fingerprint, n_rows), one row per id; an id with several fingerprints uses the
    smallest. Each distinct content has its smallest member `id`, its member count (`copies`) and
    the fields of `content`. Items with a null fingerprint or id are never linked.
    """
    fingerprint = F.min(F.when(F.isnotnull("id"), F.col("fingerprint"))).alias(
        "fingerprint"
    )
    members = materialize(
        items.groupBy("id").agg(fingerprint, F.count("*").alias("n_rows"))
    )
    groups = members.groupBy("fingerprint").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )
    contents = items.groupBy("fingerprint").agg(F.first("content").alias("content"))
    distinct = groups.join(contents, "fingerprint")
    return members, materialize(
        distinct.select("fingerprint", "id", "copies", "content.*")
    )


def summarize_links(left: pa.Table, right: pa.Table, adjacency: np.ndarray) -> pa.Table:
    """Build `LINK_SUMMARY_SCHEMA` rows from an adjacency matrix between two (id, copies) tables."""
    combined = pa.concat_tables(
        [side.select(["id", "copies"]) for side in (left, right)]
    )
    ids, first_idx, node_idx = np.unique(
        combined["id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_idx]
    rows, columns = np.nonzero(adjacency)
    endpoints = node_idx[rows], node_idx[len(left) + columns]
    src = np.concatenate(endpoints)
    dst = np.concatenate(endpoints[::-1])

    anchor = np.arange(len(ids))
    while (anchor[src] != anchor[dst]).any():
        np.minimum.at(anchor, anchor[src], anchor[dst])
        while (anchor != anchor[anchor]).any():
            anchor = anchor[anchor]
    link_counts = np.bincount(src, copies[dst], len(ids)).astype(np.int64)
    return pa.table({"id": ids, "links": link_counts, "anchor": ids[anchor]}).filter(
        link_counts > 0
    )


def summarize_core_links(cores: DataFrame) -> DataFrame:
    """Build `LINK_SUMMARY_SCHEMA` rows that fully connect each core in `cores(id, copies, core)`."""
    totals = cores.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("id").alias("anchor")
    )
    members = cores.join(prepare_for_skew_join(totals), "core")
    return members.selectExpr("id", "total - copies AS links", "anchor")


def assign_block(num_blocks: str) -> Column:
    """Hash an item into one of `core_blocks` if it is `in_core`, otherwise one of `num_blocks`."""
    return F.expr(
        f"IF(in_core, -1 - pmod(hash(id), core_blocks), pmod(hash(id), {num_blocks}))"
    )


def get_comparison_blocks(num_blocks: str) -> Column:
    """Return all block ids to compare an item against, skipping core blocks if it is `in_core`."""
    return F.expr(
        f"array_remove(sequence(IF(in_core, 0, -core_blocks), {num_blocks}), {num_blocks})"
    )


def assign_duplicate_classes(
    members: DataFrame, distinct: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return (id, n_links, class_id, kept, n_rows) per member.

    `summaries` must count each link exactly once.
    """
    summaries = materialize(summaries)
    components = connected_components(
        summaries.selectExpr("anchor AS left", "id AS right")
    )
    content_classes = (
        distinct.join(
            summaries.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
        )
        .join(components, "id", "left")
        .selectExpr(
            "fingerprint",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, id) AS class_id",
        )
    )
    return members.join(content_classes, "fingerprint", "left").selectExpr(
        "id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(class_id, id) AS class_id",
        "coalesce(class_id = id, true) AS kept",
        "n_rows",
    )
