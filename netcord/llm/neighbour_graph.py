"""Build k-NN graphs with NN-descent and query them with beam search, scored by inner product.

A graph is a table with one row per node. Each node has a randomly assigned index (`slot`) within
its `shard`. Edges never cross shards, so a single task can score and search a shard.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.llm.vectors import to_lists, to_matrix
from netcord.llm.words import enumerate_runs
from netcord.workspace import materialize, materialize_and_measure

MAX_ITERATIONS = 12
# NN-descent stops when an iteration replaces less than this fraction of all edges.
CONVERGENCE_THRESHOLD = 0.1
NODE_BATCH_SIZE = 256
PAIR_BATCH_SIZE = 2048
EXPANSION_BATCH_SIZE = 8

_EMPTY_SLOT = -1
_NODE_COLUMNS = ["shard", "id", "vector"]
_EDGE_SCHEMA = (
    "slot int, neighbours array<int>, fresh array<boolean>, links array<int>,"
    " fresh_links array<int>"
)


def build_knn_graph(nodes: DataFrame, width: int, degree: int) -> DataFrame:
    """Build an approximate k-NN graph of `nodes(shard, id, vector)` with `degree` neighbours each.

    Starting from random edges, each iteration self-joins the graph to get every node's neighbours'
    neighbours as candidates, and keeps the nearest. A candidate must be reached through an edge
    added in the previous iteration (`fresh`); otherwise it has already been evaluated. A node's
    `links` are its `neighbours` plus up to as many reverse neighbours. The join shuffles only
    slots, never vectors.
    """
    schema = f"{nodes.select(_NODE_COLUMNS).schema.toDDL()}, {_EDGE_SCHEMA}"
    initial_graph = nodes.groupBy("shard").applyInArrow(
        lambda shard: _init_random_graph(shard, degree), schema
    )
    graph = materialize(initial_graph)
    for _ in range(MAX_ITERATIONS):
        edges = graph.selectExpr(
            "shard",
            "slot AS origin",
            "inline(arrays_zip(neighbours, fresh)) AS (slot, is_fresh)",
        )
        candidates = (
            edges.join(
                graph.select("shard", "slot", "links", "fresh_links"), ["shard", "slot"]
            )
            .selectExpr(
                "shard AS home", "origin", "IF(is_fresh, links, fresh_links) AS offered"
            )
            .filter("size(offered) > 0")
        )
        graph, edge_counts = materialize_and_measure(
            graph.groupBy("shard")
            .cogroup(candidates.groupBy("home"))
            .applyInArrow(
                lambda shard, shard_candidates: _refine_neighbours(
                    shard, shard_candidates, width
                ),
                schema,
            ),
            all=F.sum(F.size("fresh")),
            fresh=F.sum(F.size(F.array_remove("fresh", False))),
        )
        if (
            not edge_counts["all"]
            or edge_counts["fresh"] < CONVERGENCE_THRESHOLD * edge_counts["all"]
        ):
            break
    return graph.select(*_NODE_COLUMNS, "slot", "links")


def search_shard(
    shard: pa.Table, queries: pa.Table, width: int, beam: int, k: int
) -> pa.Table:
    """Return (query_id, id, score) for the top `k` nodes per query in `queries(query_id, query)`.

    The beam search runs in single precision; its final `beam` nodes are rescored exactly.
    """
    shard = shard.sort_by("slot")
    ids = shard["id"].to_numpy()
    links = to_matrix(shard["links"], fill=_EMPTY_SLOT)
    points_f64 = to_matrix(shard["vector"], width).astype(np.float64)
    points_f32 = _to_scaled_float32(points_f64)
    results = [pa.table({"query_id": ids[:0], "id": ids[:0], "score": np.zeros(0)})]
    for batch in queries.to_batches(NODE_BATCH_SIZE):
        query_vectors = to_matrix(batch["query"], width).astype(np.float64)
        slots = _beam_search(
            points_f32, links, _to_scaled_float32(query_vectors, axis=1), beam
        )
        scores = _inner_products(query_vectors, points_f64, slots, slots != _EMPTY_SLOT)
        top_idx = np.lexsort((ids[slots], -scores))[:, :k]
        columns = {
            "query_id": np.repeat(batch["query_id"].to_numpy(), top_idx.shape[1]),
            "id": ids[np.take_along_axis(slots, top_idx, axis=1)].ravel(),
            "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
        }
        results.append(pa.table(columns))
    return pa.concat_tables(results)


def _beam_search(
    points: np.ndarray, links: np.ndarray, queries: np.ndarray, beam: int
) -> np.ndarray:
    """Track each query's top `beam` nodes, expanding them best first until all are expanded."""
    beam = min(beam, len(points))
    query_idx = np.arange(len(queries))[:, None]
    slots = np.tile(np.arange(beam, dtype=np.int32), (len(queries), 1))
    scores = queries @ points[:beam].T
    pending = np.ones(slots.shape, bool)
    visited = np.ones((len(queries), len(points) + 1), bool)
    visited[:, beam:_EMPTY_SLOT] = False
    while True:
        top_idx = np.argsort(-scores, axis=1)[:, :beam]
        slots = slots[query_idx, top_idx]
        scores = scores[query_idx, top_idx]
        pending = pending[query_idx, top_idx]
        if not pending.any():
            return slots
        expanded = np.argsort(~pending, axis=1, kind="stable")[:, :EXPANSION_BATCH_SIZE]
        pending[query_idx, expanded] = False
        candidates, is_new = _deduplicate_slots(
            links[slots[query_idx, expanded]].reshape(len(queries), -1)
        )
        is_new &= ~visited[query_idx, candidates]
        visited[query_idx, candidates] = True
        slots = np.hstack([slots, candidates])
        pending = np.hstack([pending, is_new])
        scores = np.hstack(
            [scores, _inner_products(queries, points, candidates, is_new)]
        )


def _init_random_graph(shard: pa.Table, degree: int) -> pa.Table:
    size, rng = len(shard), np.random.default_rng(0)
    degree = min(degree, size - 1)
    # Adding its rank to each sorted sample makes them distinct: no self-loops or duplicate edges.
    offsets = (
        np.sort(rng.integers(size - degree, size=(size, degree)))
        + np.arange(degree)
        + 1
    )
    neighbours = ((np.arange(size)[:, None] + offsets) % size).astype(np.int32)
    shuffled = shard.sort_by("id").take(rng.permutation(size))
    return _with_edges(shuffled, neighbours, np.ones(neighbours.shape, bool))


def _refine_neighbours(shard: pa.Table, candidates: pa.Table, width: int) -> pa.Table:
    shard = shard.sort_by("slot")
    points = _to_scaled_float32(to_matrix(shard["vector"], width))
    previous = to_matrix(shard["neighbours"])
    origin_order = np.argsort(candidates["origin"].to_numpy())
    offsets = np.searchsorted(
        candidates["origin"].to_numpy()[origin_order], np.arange(len(shard) + 1)
    )
    candidate_lists = candidates["offered"].combine_chunks()
    updated = np.empty_like(previous)
    for start in range(0, len(shard), NODE_BATCH_SIZE):
        nodes = np.arange(start, min(start + NODE_BATCH_SIZE, len(shard)))
        batch_offsets = offsets[start : nodes[-1] + 2]
        batch = candidate_lists.take(origin_order[batch_offsets[0] : batch_offsets[-1]])
        node_candidates = pa.ListArray.from_arrays(
            batch.offsets.take(batch_offsets - batch_offsets[0]), batch.values
        )
        slots, is_valid = _deduplicate_slots(
            np.hstack([previous[nodes], to_matrix(node_candidates, fill=_EMPTY_SLOT)])
        )
        scores = _inner_products(
            points[nodes], points, slots, is_valid & (slots != nodes[:, None])
        )
        top_idx = np.argsort(-scores, axis=1)[:, : previous.shape[1]]
        updated[nodes] = np.take_along_axis(slots, top_idx, axis=1)
    return _with_edges(
        shard, updated, (updated[:, :, None] != previous[:, None, :]).all(axis=2)
    )


def _with_edges(shard: pa.Table, neighbours: np.ndarray, fresh: np.ndarray) -> pa.Table:
    """Build graph rows, adding reverse links for the incoming edges ranked best by their origin."""
    size, degree = neighbours.shape
    edge_idx = np.argsort(neighbours.T.ravel(), kind="stable")
    node_idx, rank = enumerate_runs(np.bincount(neighbours.ravel(), minlength=size))
    edge_idx = edge_idx[rank < degree]
    reverse_idx = (node_idx[rank < degree], degree + rank[rank < degree])
    links = np.hstack([neighbours, np.full_like(neighbours, _EMPTY_SLOT)])
    fresh_links = np.hstack([fresh, np.zeros_like(fresh)])
    links[reverse_idx], fresh_links[reverse_idx] = (
        edge_idx % size,
        fresh.T.ravel()[edge_idx],
    )
    edge_columns = {
        "slot": np.arange(size, dtype=np.int32),
        "neighbours": to_lists(neighbours),
        "fresh": to_lists(fresh),
        "links": to_lists(links, links != _EMPTY_SLOT),
        "fresh_links": to_lists(links, fresh_links),
    }
    return pa.table({name: shard[name] for name in _NODE_COLUMNS} | edge_columns)


def _deduplicate_slots(slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row-sorted slots and a mask of each non-empty slot's first occurrence per row."""
    slots = np.sort(slots, axis=1)
    return slots, np.diff(slots, axis=1, prepend=np.int32(_EMPTY_SLOT)) > 0


def _inner_products(
    queries: np.ndarray, points: np.ndarray, slots: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Score each query against the points in its row of `slots`; -inf where `mask` is false."""
    query_idx = np.nonzero(mask)[0]
    point_idx = slots[mask]
    products = np.empty(len(point_idx), points.dtype)
    for start in range(0, len(point_idx), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        operands = queries.take(query_idx[batch], axis=0), points.take(
            point_idx[batch], axis=0
        )
        products[batch] = np.einsum("ij,ij->i", *operands)
    scores = np.full(slots.shape, -np.inf, points.dtype)
    scores[mask] = products
    return scores


def _to_scaled_float32(matrix: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Cast to float32, scaling first to avoid overflow in products without changing their order."""
    return (matrix / np.abs(matrix).max(axis=axis, keepdims=True)).astype(np.float32)
