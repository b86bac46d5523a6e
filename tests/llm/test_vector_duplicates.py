"""Tests that multi-index search finds the brute-force links with no false positives."""

import numpy as np
import pytest

from netcord.llm import queries, vector_duplicates
from netcord.llm.vector_duplicates import MultiIndex, find_similar_vectors
from tests.llm.support import (
    EMBEDDING_SCHEMA,
    INVALID_VECTORS,
    collect_by_id,
    find_connected_components,
    with_conflicting_columns,
)
from tests.support import read_table


def brute_force_components(rows):
    ids, vectors, labels = zip(*rows)
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    return find_connected_components(
        ids, (unit_vectors @ unit_vectors.T >= 0.98) & np.equal.outer(labels, labels)
    )


def collect_links_and_components(result_df):
    rows_by_id = collect_by_id(result_df, "vec_id")
    assert all(
        row.kept == (vec_id == row.component_id) for vec_id, row in rows_by_id.items()
    )
    return {
        vec_id: (row.n_links, row.component_id) for vec_id, row in rows_by_id.items()
    }


def to_embedding_rows(vectors, labels):
    return list(
        zip(range(len(vectors)), vectors.astype(np.float32).tolist(), labels.tolist())
    )


def test_nearest_cells_are_sorted_by_distance():
    rng = np.random.default_rng(0)
    index = MultiIndex(rng.normal(size=(5, 4)), rng.normal(size=(6, 3)))
    points = rng.normal(size=(50, 7))
    centroids = np.array(
        [[*front, *back] for front in index.front for back in index.back]
    )
    cells_by_distance = np.linalg.norm(points[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for num_cells in (1, 4, 30, 99):
        assert (
            index.nearest_cells(points, num_cells) == cells_by_distance[:, :num_cells]
        ).all()


def test_recall_for_pairs_near_threshold(spark):
    rng = np.random.default_rng(1)
    originals = rng.normal(size=(1500, 32))
    vectors = np.vstack(
        [originals, 3 * (originals + 0.19 * rng.normal(size=originals.shape))]
    )
    rows = to_embedding_rows(vectors, np.arange(3000) % 2)
    result_df = find_similar_vectors(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), cell_rows=8
    )
    actual = collect_links_and_components(result_df)
    expected = brute_force_components(rows)
    assert all(
        actual[vec_id][0] <= n_links for vec_id, (n_links, _) in expected.items()
    )
    expected_links = sum(n_links for n_links, _ in expected.values())
    assert 1000 < expected_links < 2900
    assert sum(n_links for n_links, _ in actual.values()) >= 0.98 * expected_links


def test_counts_each_link_once_with_skewed_cells_and_duplicates(spark):
    rng = np.random.default_rng(2)
    cluster = rng.normal(size=16) + 0.13 * rng.normal(size=(300, 16))
    background = rng.normal(size=(200, 16))
    vectors = rng.permutation(np.vstack([cluster, cluster[[0] * 200], background]))
    rows = to_embedding_rows(vectors, (rng.random(700) < 0.1).astype(int))
    embeddings_df = spark.createDataFrame(rows, EMBEDDING_SCHEMA)
    result_df = find_similar_vectors(embeddings_df, target_recall=1.0, block_rows=32)
    assert collect_links_and_components(result_df) == brute_force_components(rows)


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    original_tiles = vector_duplicates._tiles
    tile_row_counts = []

    def spy_tiles(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(vector_duplicates, "_tiles", spy_tiles)
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=32) + 0.03 * rng.normal(size=(3000, 32))
    rows = to_embedding_rows(
        np.vstack([cluster, rng.normal(size=(500, 32))]), np.zeros(3500, int)
    )
    result_df = find_similar_vectors(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), block_rows=32
    )
    assert collect_links_and_components(result_df) == brute_force_components(rows)
    assert tile_row_counts[0] < 10 * len(rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(INVALID_VECTORS * 2, start=100)
    ]
    rows += [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e30, 2e30], 0),
        (3, [1.0, 2.0], 1),
    ]
    rows += [(4, [1.0, 2.0], None), (5, [1.0, 2.0], None), (6, [1.0, 2.0, 0.0], 0)]
    rows += [(None, [1.0, 2.0], 0)]
    embeddings_df = with_conflicting_columns(
        spark.createDataFrame(rows, EMBEDDING_SCHEMA), "id kind route kept"
    )
    expected = {vec_id: (0, vec_id) for vec_id, _, _ in rows} | {1: (1, 1), 2: (1, 1)}
    assert collect_links_and_components(find_similar_vectors(embeddings_df)) == expected


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, [2.0], 0)]])
def test_handles_empty_and_single_row_input(spark, rows):
    result_df = find_similar_vectors(spark.createDataFrame(rows, EMBEDDING_SCHEMA))
    assert collect_links_and_components(result_df) == {
        vec_id: (0, vec_id) for vec_id, _, _ in rows
    }


def test_sample_matches_brute_force(spark, sample):
    rows = [tuple(row.values()) for row in read_table(sample, "embeddings")]
    assert collect_links_and_components(
        queries.embedding_duplicates(spark, sample)
    ) == brute_force_components(rows)
