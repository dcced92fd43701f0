"""In-memory k-means for fitting language profiles and vector indexes on bounded samples."""

from __future__ import annotations

import numpy as np

_TILE_CELLS = 1 << 21


def squared_distances(vectors: np.ndarray, other_vectors: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances, subject to floating-point rounding."""
    distances = vectors @ (-2 * other_vectors.T)
    distances += squared_norms(vectors)[:, None]
    distances += squared_norms(other_vectors)
    return distances


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest centroids, nearest first."""
    tile_rows = max(1, _TILE_CELLS // len(centroids))
    tiles = (
        squared_distances(vectors[i : i + tile_rows], centroids)
        for i in range(0, len(vectors), tile_rows)
    )
    if k == 1:
        return np.concatenate([tile.argmin(1, keepdims=True) for tile in tiles])
    return np.concatenate([tile.argsort(1)[:, :k].copy() for tile in tiles])


def fit_kmeans(
    vectors: np.ndarray, k: int, steps: int, on_sphere: bool = False
) -> np.ndarray:
    """Fit up to ``k`` centroids, dropping empty clusters. ``on_sphere`` L2-normalizes centroids.

    The first ``k`` vectors are the initial centroids, so shuffle the input deterministically.
    """
    centroids, labels = vectors[:k], None
    for _ in range(steps):
        previous_labels = labels
        labels = find_nearest_centroids(vectors, centroids)[:, 0]
        if np.array_equal(labels, previous_labels):
            break
        order = labels.argsort(kind="stable")
        cluster_indices = np.split(order, np.flatnonzero(np.diff(labels[order])) + 1)
        centroids = np.stack([vectors[indices].mean(0) for indices in cluster_indices])
        if on_sphere:
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True)
    return centroids
