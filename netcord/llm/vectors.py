"""Utilities for converting embedding columns to matrices and fitting k-means codebooks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netcord.llm.sampling import bounded_sample
from netcord.llm.words import lengths_to_offsets

KMEANS_STEPS = 12
ROWS_PER_PRODUCT = 1024
# Minimum number of sample rows per centroid, which caps the codebook size.
ROWS_PER_CENTROID = 8


def is_valid_vector(vector_col: str) -> Column:
    """Return whether a vector is non-zero and all its components are finite. Never null."""
    is_finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))
    return F.coalesce(is_finite & F.exists(vector_col, lambda x: x != 0), F.lit(False))


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of the values in `columns`."""
    hashes = (
        F.xxhash64(F.lit(salt), *columns).alias(salt) for salt in ("first", "second")
    )
    return F.struct(*hashes)


def to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int | None = None, fill=0
) -> np.ndarray:
    """Convert lists to matrix rows, right-padded with `fill` to `width` (default: the longest)."""
    lengths = pc.list_value_length(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    matrix = np.full((len(lists), width or lengths.max(initial=0)), fill, values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def to_lists(matrix: np.ndarray, mask: np.ndarray | bool = True) -> pa.Array:
    """Convert each matrix row to a list of the entries selected by `mask`."""
    mask = np.broadcast_to(mask, matrix.shape)
    return pa.ListArray.from_arrays(lengths_to_offsets(mask.sum(axis=1)), matrix[mask])


def l2_normalize(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scale vectors to unit length in double precision. They must pass `is_valid_vector`."""
    matrix = to_matrix(vectors, width).astype(np.float64)
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def sample_unit_vectors(
    df: DataFrame, row_count: int, width: int, limit: int
) -> np.ndarray:
    """Sample and L2-normalize at most `limit` of the `row_count` values in the `vector` column."""
    sample = bounded_sample(
        df.select("vector"), 1.25 * limit / max(row_count, 1), limit
    )
    return l2_normalize(sample.toArrow()["vector"], width)


def fit_codebook(points: np.ndarray, max_centroids: int) -> np.ndarray:
    """Fit at most `max_centroids` k-means centroids to `points`, which must be in random order."""
    centroids = points[
        : max(1, min(max_centroids, len(points) // ROWS_PER_CENTROID))
    ].copy()
    for _ in range(KMEANS_STEPS):
        assignments = find_nearest_centroids(points, centroids, 1)[0][:, 0]
        counts = np.bincount(assignments, minlength=len(centroids))
        for axis, values in enumerate(points.T):
            sums = np.bincount(assignments, values, len(centroids))
            np.divide(sums, counts, out=centroids[:, axis], where=counts > 0)
    return centroids


def find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of each point's `k` nearest centroids."""
    indices, distances = [], []
    for batch in np.array_split(points, len(points) // ROWS_PER_PRODUCT + 1):
        sq_dists = (
            (batch**2).sum(axis=1)[:, None]
            - 2 * batch @ centroids.T
            + (centroids**2).sum(1)
        )
        order = sq_dists.argmin(axis=1)[:, None] if k == 1 else sq_dists.argsort(axis=1)
        indices.append(order[:, :k].astype(np.int32))
        distances.append(np.take_along_axis(sq_dists, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(distances)
