"""Test k-NN graph construction and nearest-neighbour search against brute-force results."""

import numpy as np
import pytest

from netcord.llm import neighbours, queries
from netcord.llm.neighbour_graph import build_knn_graph
from netcord.llm.neighbours import build_index, find_nearest_neighbours
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    with_conflicting_columns,
)
from tests.support import read_table


def table(spark, vectors):
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    return spark.createDataFrame(rows, EMBEDDING_SCHEMA)


def recall(result, vectors, k=20):
    """Validate ranks and scores, then return mean recall@k. Ids are row indices into `vectors`."""
    vectors = vectors.astype(np.float64)
    result_pdf = result.toPandas()
    recalls = []
    assert set(result_pdf.query_id) == set(range(0, len(vectors), 20))
    for query_id, rows in result_pdf.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert rows["rank"].tolist() == list(range(1, k + 1))
        assert rows.score.to_numpy() == pytest.approx(scores[rows.vec_id], rel=1e-12)
        assert list(zip(-rows.score, rows.vec_id)) == sorted(
            set(zip(-rows.score, rows.vec_id))
        )
        recalls.append(rows.vec_id.isin(np.argsort(-scores, kind="stable")[:k]).mean())
    return np.mean(recalls)


def test_nn_descent_finds_most_true_neighbours(spark):
    vectors = np.random.default_rng(0).normal(size=(2000, 12)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nodes = table(spark, vectors).selectExpr(
        "0L AS shard", "vec_id AS id", "embedding AS vector"
    )
    graph = sorted(
        build_knn_graph(nodes, width=12, degree=12).collect(),
        key=lambda node: node.slot,
    )
    true_neighbours = np.argsort(-vectors @ vectors.T, axis=1)[:, 1:11]
    hits = [
        np.isin(true_neighbours[node.id], [graph[slot].id for slot in node.links])
        for node in graph
    ]
    assert np.mean(hits) >= 0.9


def test_recall_on_sample(spark, sample):
    vectors = np.array([row["embedding"] for row in read_table(sample, "embeddings")])
    assert recall(queries.embedding_neighbours(spark, sample), vectors) >= 0.95


def test_recall_with_shards_query_blocks_duplicates_and_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 64)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(3000, 24)) * rng.lognormal(0, 0.3, (3000, 1))
    dense_cluster = base_vectors[0] + 0.05 * rng.normal(size=(1500, 24))
    vectors = rng.permutation(
        np.vstack([base_vectors, dense_cluster, base_vectors[[1] * 1500]])
    ).astype(np.float32)
    embeddings = table(spark, vectors)
    result = find_nearest_neighbours(
        embeddings, embeddings.where("vec_id % 20 = 0"), shard_rows=800
    )
    assert recall(result, vectors) >= 0.93


def test_clustered_queries_probe_few_cells(spark):
    rng = np.random.default_rng(2)
    centres = np.repeat(rng.normal(size=(60, 24)), 50, axis=0)
    vectors = centres + 0.1 * rng.normal(size=centres.shape)
    embeddings = table(spark, vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    index = build_index(embeddings, shard_rows=300)
    tuning_queries = embeddings.where("vec_id % 20 = 0").selectExpr(
        "vec_id query_id", "embedding query"
    )
    search_params = index.tune(tuning_queries, k=20, target_recall=0.95)
    assert search_params.recall >= 0.95
    assert search_params.cells <= 2 and len(index.centroids) >= 10


def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark):
    rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(INVALID_VECTORS, start=100)
    ]
    rows += [
        (0, [1.0, 0.0], 0),
        (0, [1.0, 0.0], 0),
        (1, [1.0, 0.0], None),
        (2, [1.0, 5.0], 0),
    ]
    rows += [(3, [2.0], 0), (4, [-1.0, 0.0, 7.0], 0), (None, [9.0, 9.0], 0)]
    embeddings = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), "id score shard rank"
    )
    result = find_nearest_neighbours(
        embeddings, embeddings.where("vec_id = 0 OR vec_id >= 100")
    )
    assert sorted(result.collect()) == [
        (0, 1, 3, 2),
        (0, 2, 1, 1),
        (0, 3, 2, 1),
        (0, 4, 4, -1),
    ]


@pytest.mark.parametrize("indexed, asked", [(0, 0), (0, 1), (1, 0), (1, 1)])
def test_returns_no_rows_without_queries_or_neighbours(spark, indexed, asked):
    embeddings = table(spark, np.ones((1, 3)))
    result = find_nearest_neighbours(embeddings.limit(indexed), embeddings.limit(asked))
    assert result.columns == ["query_id", "rank", "vec_id", "score"]
    assert result.count() == 0
