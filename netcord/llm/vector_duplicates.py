"""Find near-duplicate embeddings with an inverted multi-index.

Each half of a vector is quantised with its own codebook, and a pair of codes identifies a cell of
the product grid. A vector is indexed in its nearest cell and also probes the next nearest ones,
where it is compared exactly with the vectors indexed there.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netcord.llm import vectors
from netcord.llm.links import (
    LINK_SUMMARY_SCHEMA,
    summarize_core_links,
    collapse_exact_duplicates,
    assign_block,
    get_comparison_blocks,
    summarize_links,
    assign_duplicate_classes,
)
from netcord.operators.joins import broadcast_if_small, prepare_for_skew_join
from netcord.workspace import materialize

CALIBRATION_PAIRS = 4096

_TILE_KEY = ["kind", "cell", "blocks"]


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks for the first (`front`) and second (`back`) halves of unit vectors."""

    front: np.ndarray
    back: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: float, threshold: float) -> MultiIndex:
        """Fit both codebooks, dropping near-duplicate centroids that would split dense clusters."""
        codebooks = []
        for half in np.array_split(sample, 2, axis=1):
            remaining = vectors.fit_codebook(half, ceil(sqrt(n_cells)))
            centroids = []
            while len(remaining):
                centroids.append(remaining[0])
                remaining = remaining[
                    ((remaining - remaining[0]) ** 2).sum(axis=1) > 1 - threshold
                ]
            codebooks.append(np.array(centroids))
        return cls(*codebooks)

    @property
    def cells(self) -> int:
        return len(self.front) * len(self.back)

    def nearest_cells(self, points: np.ndarray, count: int) -> np.ndarray:
        """Return each point's `count` nearest cells in order, using the multi-sequence algorithm.

        With both codebooks sorted by distance, the frontier holds the first unvisited back code for
        each front code. Each step takes the nearest cell on that frontier.
        """
        first, second = np.array_split(points, 2, axis=1)
        front_ids, front_dists = vectors.find_nearest_centroids(
            first, self.front, count
        )
        back_ids, back_dists = vectors.find_nearest_centroids(second, self.back, count)
        back_dists = np.pad(back_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        point = np.arange(len(points))
        frontier = np.zeros_like(front_ids)
        visited = []
        for _ in range(min(count, self.cells)):
            row = (
                front_dists + np.take_along_axis(back_dists, frontier, axis=1)
            ).argmin(axis=1)
            visited.append(
                front_ids[point, row] * len(self.back)
                + back_ids[point, frontier[point, row]]
            )
            frontier[point, row] += 1
        return np.stack(visited, axis=1)

    def visits_for_recall(
        self, sample: np.ndarray, threshold: float, recall: float
    ) -> int:
        """Estimate the number of cells to probe to reach `recall` on worst-case pairs.

        These pairs lie exactly at the threshold and are generated by randomly rotating samples.
        """
        if self.cells == 1 or sample.shape[1] == 1:
            return 1
        points = np.resize(sample, (CALIBRATION_PAIRS, sample.shape[1]))
        orthogonal = np.random.default_rng(0).normal(size=points.shape)
        orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
        orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
        rotated = threshold * points + sqrt(1 - threshold**2) * orthogonal
        n_probes = 8
        while True:
            cells_a = self.nearest_cells(points, n_probes)
            cells_b = self.nearest_cells(rotated, n_probes)
            hits = np.logical_or.accumulate(
                (cells_a == cells_b[:, :1]) | (cells_b == cells_a[:, :1]), axis=1
            )
            if hits[:, -1].mean() >= recall:
                return int(np.argmax(hits.mean(axis=0) >= recall)) + 1
            n_probes *= 2


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    target_recall: float = 0.995,
    cell_rows: int = 64,
    sample_rows: int = 32_768,
    block_rows: int = 1024,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) per vec_id in (vec_id, embedding, label) rows.

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least `threshold`. There are no false positives. Recall is about `target_recall` at the
    threshold and higher for closer pairs. `component_id` is the smallest vec_id in the connected
    component, and that vector is marked as `kept`.

    The codebooks are fitted on at most `sample_rows` vectors, targeting about `cell_rows` vectors
    per cell for the largest label. Every vector is indexed; exact duplicates are compared once, and
    oversized cells are compared in blocks of `block_rows`.

    Rows are never linked if the id or label is null, or the vector is null, zero or has a null or
    non-finite component. Rows are deduplicated by vec_id. Other columns are ignored, and empty
    input returns an empty result.
    """
    if not (-1 <= threshold <= 1 and 0 < target_recall <= 1):
        raise ValueError("threshold must be a cosine and target_recall lie in (0, 1]")
    is_comparable = vectors.is_valid_vector("embedding") & F.isnotnull("label")
    group_key = F.struct("label", F.size("embedding").alias("width")).alias("kind")
    members, distinct = collapse_exact_duplicates(
        embeddings.select(
            F.col("vec_id").cast("long").alias("id"),
            F.when(is_comparable, vectors.fingerprint("label", "embedding")).alias(
                "fingerprint"
            ),
            F.struct(group_key, F.col("embedding").alias("vector")).alias("content"),
        )
    )
    group_sizes = distinct.groupBy("kind").count()
    count, max_group_size, width = group_sizes.agg(
        F.sum("count"), F.max("count"), F.max("kind.width")
    ).first()
    summaries = distinct.sparkSession.createDataFrame([], LINK_SUMMARY_SCHEMA)
    if count:
        sample = vectors.sample_unit_vectors(distinct, count, width, sample_rows)
        index = MultiIndex.fit(sample, max_group_size / cell_rows, threshold)
        n_probes = index.visits_for_recall(sample, threshold, target_recall)

        @F.arrow_udf("array<int>")
        def find_probe_cells(batch: pa.Array) -> pa.Array:
            return vectors.to_lists(
                index.nearest_cells(vectors.l2_normalize(batch, width), n_probes)
            )

        routed = materialize(
            distinct.drop("fingerprint").withColumn("route", find_probe_cells("vector"))
        )
        cores = _find_cluster_cores(routed, threshold, width, block_rows)
        # Repartition explicitly, or Spark would reuse the partitioning by cell and never split one.
        summaries = (
            _tiles(routed, cores, block_rows)
            .repartition(*_TILE_KEY)
            .groupBy(*_TILE_KEY)
            .applyInArrow(
                lambda tile: _verify_candidate_pairs(threshold, width, tile),
                LINK_SUMMARY_SCHEMA,
            )
            .union(summarize_core_links(cores))
        )
    return assign_duplicate_classes(members, distinct, summaries).selectExpr(
        "id AS vec_id", "n_links", "class_id AS component_id", "kept"
    )


def _find_cluster_cores(
    routed: DataFrame, threshold: float, width: int, block_rows: int
) -> DataFrame:
    """Return (id, copies, core) for vectors within half the threshold angle of an oversized cell's mean."""
    indexed = routed.withColumn("cell", F.col("route")[0])
    oversized_cells = broadcast_if_small(
        indexed.groupBy("kind", "cell")
        .agg(F.min("id").alias("core"), F.count("*").alias("size"))
        .filter(F.col("size") > block_rows)
    )

    @F.arrow_udf("array<double>")
    def normalize(batch: pa.Array) -> pa.Array:
        return vectors.to_lists(vectors.l2_normalize(batch, width))

    candidates = indexed.join(oversized_cells, ["kind", "cell"])
    candidates = materialize(
        candidates.select("id", "copies", "core", normalize("vector").alias("unit"))
    )
    centroids = (
        candidates.select("core", F.posexplode("unit").alias("axis", "value"))
        .groupBy("core", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("core")
        .agg(
            F.array_sort(F.collect_list(F.struct("axis", "value")))["value"].alias(
                "centre"
            ),
            F.sqrt(F.sum(F.col("value") ** 2)).alias("length"),
        )
    )
    dot_product = F.expr(
        "aggregate(zip_with(unit, centre, (x, y) -> x * y), 0D, (sum, x) -> sum + x)"
    )
    # The margin prevents rounding errors from linking a pair just below the threshold.
    is_near = dot_product > F.col("length") * (sqrt((1 + threshold) / 2) + 1e-9)
    core_members = candidates.join(prepare_for_skew_join(centroids), "core").filter(
        is_near
    )
    return materialize(core_members.select("id", "copies", "core"))


def _tiles(routed: DataFrame, cores: DataFrame, block_rows: int) -> DataFrame:
    """Pair every block of a cell's query vectors with every block of its indexed vectors.

    A vector queries every cell in its `route` ("visitor") and is indexed in the first ("resident").
    """
    probes = (
        routed.join(broadcast_if_small(cores.drop("copies")), "id", "left")
        .select("*", F.posexplode("route").alias("step", "cell"))
        .withColumn("in_core", F.expr("step = 0 AND core IS NOT NULL"))
    )
    roles = {
        "core": "in_core",
        "visitor": "NOT in_core",
        "resident": "NOT in_core AND step = 0",
    }
    block_counts = probes.groupBy("kind", "cell").agg(
        *(
            F.expr(f"ceil(count_if({x}) / {block_rows}) {role}_blocks")
            for role, x in roles.items()
        )
    )
    is_primary_cell = F.col("step") == 0
    query_block = assign_block("visitor_blocks")
    index_block = assign_block("resident_blocks")
    query_tiles = F.transform(
        get_comparison_blocks("resident_blocks"), lambda n: F.array(query_block, n)
    )
    index_tiles = F.transform(
        get_comparison_blocks("visitor_blocks"), lambda n: F.array(n, index_block)
    )
    block_pairs = F.when(
        is_primary_cell, F.array_union(query_tiles, index_tiles)
    ).otherwise(query_tiles)
    return (
        probes.join(prepare_for_skew_join(block_counts), ["kind", "cell"])
        .withColumn("blocks", F.explode(block_pairs))
        .select(
            *routed.columns,
            "cell",
            "blocks",
            (query_block == F.col("blocks")[0]).alias("visits"),
            F.when(is_primary_cell, index_block == F.col("blocks")[1])
            .otherwise(False)
            .alias("resides"),
        )
    )


def _verify_candidate_pairs(threshold: float, width: int, tile: pa.Table) -> pa.Table:
    """Summarize a tile's links. For reciprocal probes, count only the one from the smaller id."""
    queries = tile.filter(tile["visits"])
    indexed = tile.filter(tile["resides"])
    query_matrix, index_matrix = (
        vectors.l2_normalize(side["vector"], width) for side in (queries, indexed)
    )
    primary_cells = pc.list_element(queries["route"], 0).to_numpy()
    is_reciprocal = np.zeros((len(queries), len(indexed)), bool)
    for cells in vectors.to_matrix(indexed["route"]).T:
        is_reciprocal |= primary_cells[:, None] == cells
    has_smaller_id = queries["id"].to_numpy()[:, None] < indexed["id"].to_numpy()
    is_linked = (query_matrix @ index_matrix.T >= threshold) & (
        has_smaller_id | ~is_reciprocal
    )
    return summarize_links(queries, indexed, is_linked)
