"""Approximate nearest neighbour search by inner product, using graphs built by NN-descent.

Vectors are clustered by direction into cells, and large cells are split into shards that fit in one
task. Each shard has its own graph. A query probes the graphs of its nearest cells. The number of
cells and the beam width are tuned by measuring recall against brute force on a query sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcord.llm import vectors
from netcord.llm.links import collapse_exact_duplicates
from netcord.llm.neighbour_graph import build_knn_graph, search_shard
from netcord.llm.sampling import bounded_sample
from netcord.llm.words import lengths_to_offsets
from netcord.operators.joins import broadcast_if_small, prepare_for_skew_join
from netcord.operators.selection import top_k_per_group
from netcord.workspace import materialize

QUERIES_PER_TASK = 4096
MIN_BEAM_WIDTH = 96

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = "query_id long, id long, score double"


@dataclass(frozen=True)
class SearchParams:
    """The number of cells to probe per query, the beam width, and the measured recall."""

    cells: int
    beam: int
    recall: float | None = None


@dataclass(frozen=True)
class NeighbourIndex:
    """k-NN graphs over the distinct vectors, with `members(id, vec_id)` mapping nodes to vectors.

    Cell `n` has `cell_rows[n]` nodes, stored in shards [first_shards[n], first_shards[n + 1]).
    """

    graph: DataFrame
    members: DataFrame
    centroids: np.ndarray
    cell_rows: np.ndarray
    first_shards: np.ndarray

    @property
    def width(self) -> int:
        return self.centroids.shape[1]

    def search(self, queries: DataFrame, k: int, params: SearchParams) -> DataFrame:
        """Return (query_id, rank, vec_id, score) for each query's approximate top `k` neighbours.

        `queries(query_id, query)` must have valid vectors and unique ids.
        """
        nodes = self._nearest_nodes(queries, k + 1, params)
        # Duplicates have equal scores, so only a node's smallest vec_ids can be in the top k.
        top_members = top_k_per_group(self.members, ["id"], ["vec_id"], k + 1).drop(
            "place"
        )
        candidates = nodes.join(prepare_for_skew_join(top_members), "id").where(
            "vec_id != query_id"
        )
        ranked = top_k_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k
        )
        return ranked.selectExpr("query_id", "place AS rank", "vec_id", "score")

    def tune(
        self, query_sample: DataFrame, k: int, target_recall: float
    ) -> SearchParams:
        """Find the cheapest search parameters that reach `target_recall` on a small `query_sample`.

        Unprobed cells may account for a quarter of the allowed misses. Ties count as hits.
        """
        query_table = query_sample.toArrow()
        exact_candidates = self.graph.select("shard", "id", "vector").mapInArrow(
            partial(_brute_force_search, query_table, self.width, k + 1),
            f"{_CANDIDATE_SCHEMA}, shard long",
        )
        ground_truth = top_k_per_group(
            exact_candidates, ["query_id"], [F.desc("score"), "id"], k + 1
        )
        ground_truth = ground_truth.toArrow().to_pandas()

        points = vectors.l2_normalize(query_table["query"], self.width)
        cell_order, _ = vectors.find_nearest_centroids(
            points, self.centroids, len(self.centroids)
        )
        query_idx = pd.Index(query_table["query_id"].to_numpy()).get_indexer(
            ground_truth["query_id"]
        )
        cell_idx = (
            np.searchsorted(self.first_shards, ground_truth["shard"], side="right") - 1
        )
        required_probes = np.argsort(cell_order, axis=1)[query_idx, cell_idx] + 1
        num_probes = int(
            np.quantile(required_probes, 1 - (1 - target_recall) / 4, method="higher")
        )

        min_scores = ground_truth.groupby("query_id")["score"].min()
        thresholds = min_scores - 1e-12 * min_scores.abs()
        beam = max(MIN_BEAM_WIDTH, 2 * k)
        while True:
            results = self._nearest_nodes(
                query_sample, k + 1, SearchParams(num_probes, beam)
            )
            results = results.toArrow().to_pandas()
            recall = float(
                (results["score"] >= results["query_id"].map(thresholds)).sum()
                / len(ground_truth)
            )
            if recall >= target_recall or beam >= self.cell_rows.max():
                return SearchParams(num_probes, beam, recall)
            beam *= 2

    def _nearest_nodes(
        self, queries: DataFrame, k: int, params: SearchParams
    ) -> DataFrame:
        """Find each query's top `k` nodes, replicating hot shards per query block to limit skew."""
        probes = queries.withColumn(
            "shard", F.explode(self._route("query", params.cells, k))
        )
        block_counts = broadcast_if_small(
            probes.groupBy("shard").agg(
                F.ceil(F.count("*") / QUERIES_PER_TASK).alias("blocks")
            )
        )
        salted_queries = probes.join(block_counts, "shard").selectExpr(
            "shard AS visited",
            "pmod(xxhash64(query_id), blocks) AS turn",
            "query_id",
            "query",
        )
        replicated_graph = self.graph.join(block_counts, "shard").selectExpr(
            *self.graph.columns, "explode(sequence(0, blocks - 1)) AS block"
        )
        search = partial(search_shard, width=self.width, beam=params.beam, k=k)
        candidates = (
            replicated_graph.groupBy("shard", "block")
            .cogroup(salted_queries.groupBy("visited", "turn"))
            .applyInArrow(
                lambda shard, query_block: search(shard, query_block), _CANDIDATE_SCHEMA
            )
        )
        return top_k_per_group(
            candidates, ["query_id"], [F.desc("score"), "id"], k
        ).drop("place")

    def _route(self, query_col: str, num_probes: int, k: int) -> Column:
        """Return the shards of the nearest `num_probes` cells, adding cells to cover `k` nodes."""
        centroids = self.centroids
        cell_rows = self.cell_rows
        first_shards = self.first_shards

        @F.arrow_udf("array<struct<first: long, last: long>>")
        def get_shard_ranges(batch: pa.Array) -> pa.Array:
            points = vectors.l2_normalize(batch, centroids.shape[1])
            cell_order, _ = vectors.find_nearest_centroids(
                points, centroids, max(num_probes, k)
            )
            probe_mask = (
                np.cumsum(cell_rows[cell_order], axis=1) - cell_rows[cell_order] < k
            )
            probe_mask[:, :num_probes] = True
            bounds = [
                first_shards[cell_order[probe_mask]],
                first_shards[cell_order[probe_mask] + 1] - 1,
            ]
            ranges = pa.StructArray.from_arrays(bounds, ["first", "last"])
            return pa.ListArray.from_arrays(
                lengths_to_offsets(probe_mask.sum(axis=1)), ranges
            )

        return F.flatten(
            F.transform(
                get_shard_ranges(query_col), lambda r: F.sequence(r.first, r.last)
            )
        )


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    target_recall: float = 0.95,
    max_tuning_queries: int = 256,
    **index_options,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's approximate `k` nearest `embeddings`.

    Both inputs are (vec_id, embedding), and a query never matches its own vec_id. The score is the
    exact inner product in double precision; ranks start at 1, with ties broken by smallest vec_id.
    If there are fewer than `k` candidates, all are returned. The search is widened until a sample
    of at most `max_tuning_queries` reaches `target_recall`. See `build_index` for `index_options`.

    Rows are dropped if the id is null or the vector is null, zero or has a null or non-finite
    component. Short vectors are zero-padded. Rows are deduplicated by vec_id, keeping one vector
    each. Other columns are ignored, and the result is empty if either input is empty.
    """
    representative = F.min_by("vector", vectors.fingerprint("vector")).alias("query")
    unique_queries = materialize(
        _filter_valid_embeddings(queries)
        .groupBy(F.col("id").alias("query_id"))
        .agg(representative)
    )
    count, width = unique_queries.agg(F.count("*"), F.max(F.size("query"))).first()
    index = build_index(embeddings, min_width=width, **index_options) if count else None
    if index is None:
        return embeddings.sparkSession.createDataFrame([], _RESULT_SCHEMA)
    query_sample = materialize(
        bounded_sample(
            unique_queries, (2 * max_tuning_queries + 32) / count, max_tuning_queries
        )
    )
    return index.search(unique_queries, k, index.tune(query_sample, k, target_recall))


def build_index(
    embeddings: DataFrame,
    degree: int = 20,
    shard_rows: int = 8192,
    sample_rows: int = 32_768,
    min_width: int = 1,
) -> NeighbourIndex | None:
    """Index all valid vectors, or return None if there are none.

    Each node has `degree` neighbours and each shard up to roughly `shard_rows` nodes. Centroids are
    fitted on at most `sample_rows` vectors. The index supports query dimensions up to the larger of
    `min_width` and the longest indexed vector.
    """
    items = _filter_valid_embeddings(embeddings).select(
        "id",
        vectors.fingerprint("vector").alias("fingerprint"),
        F.struct("vector").alias("content"),
    )
    members, distinct = collapse_exact_duplicates(items)
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not count:
        return None
    width = max(width, min_width)
    sample = vectors.sample_unit_vectors(distinct, count, width, sample_rows)
    # Cell sizes vary; with 25% headroom, most cells still fit in a single shard.
    centroids = vectors.fit_codebook(sample, ceil(1.25 * count / shard_rows))

    @F.arrow_udf("int")
    def assign_cell(batch: pa.Array) -> pa.Array:
        nearest, _ = vectors.find_nearest_centroids(
            vectors.l2_normalize(batch, width), centroids, 1
        )
        return pa.array(nearest[:, 0])

    clustered = materialize(
        distinct.select("id", "vector", assign_cell("vector").alias("cell"))
    )
    cell_sizes = clustered.groupBy("cell").count().toArrow().sort_by("cell")
    cells = cell_sizes["cell"].to_numpy()
    cell_rows = cell_sizes["count"].to_numpy()
    first_shards = lengths_to_offsets(-(-cell_rows // shard_rows))
    layout = pa.table(
        {"cell": cells, "first": first_shards[:-1], "shards": np.diff(first_shards)}
    )
    # Safe to broadcast: there is one row per cell, and the sample size bounds the cell count.
    shard_lookup = F.broadcast(clustered.sparkSession.createDataFrame(layout))
    nodes = clustered.join(shard_lookup, "cell").selectExpr(
        "first + pmod(xxhash64(id), shards) AS shard", "id", "vector"
    )
    node_members = members.withColumnRenamed("id", "vec_id").join(
        distinct, "fingerprint"
    )
    graph = build_knn_graph(nodes, width, degree)
    return NeighbourIndex(
        graph,
        node_members.select("id", "vec_id"),
        centroids[cells],
        cell_rows,
        first_shards,
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    df = embeddings.selectExpr("CAST(vec_id AS LONG) AS id", "embedding AS vector")
    return df.where(F.isnotnull("id") & vectors.is_valid_vector("vector"))


def _brute_force_search(
    queries: pa.Table, width: int, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact `k` nearest nodes within a partition."""
    query_vectors = vectors.to_matrix(queries["query"], width).astype(np.float64)
    empty = np.zeros((len(queries), 0), np.int64)
    top_k = {"id": empty, "score": empty.astype(np.float64), "shard": empty}
    for batch in batches:
        scores = query_vectors @ vectors.to_matrix(batch["vector"], width).T
        top_idx = np.argsort(-scores, axis=1)[:, :k]
        batch_top_k = {
            name: batch[name].to_numpy()[top_idx] for name in ("id", "shard")
        }
        batch_top_k["score"] = np.take_along_axis(scores, top_idx, axis=1)
        top_k = {
            name: np.hstack([values, batch_top_k[name]])
            for name, values in top_k.items()
        }
        top_idx = np.argsort(-top_k["score"], axis=1)[:, :k]
        top_k = {
            name: np.take_along_axis(values, top_idx, axis=1)
            for name, values in top_k.items()
        }
    query_ids = np.repeat(queries["query_id"].to_numpy(), top_k["id"].shape[1])
    yield pa.record_batch(
        {"query_id": query_ids} | {n: v.ravel() for n, v in top_k.items()}
    )
