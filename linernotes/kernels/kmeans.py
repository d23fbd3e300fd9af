"""Spherical k-means steps on one block of unit vectors."""

import numpy as np

from linernotes.kernels.arrow import normalize_rows

# Vectors within this cosine distance are treated as having the same direction.
SAME_DIRECTION_TOLERANCE = 1e-9


def init_kmeans_plus_plus(
    unit_vectors: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Select up to ``k`` initial centroids with distinct directions using greedy k-means++."""
    seed_idx = [rng.integers(len(unit_vectors))]
    min_distances = 1 - unit_vectors @ unit_vectors[seed_idx[0]]
    while len(seed_idx) < k and min_distances.max() > SAME_DIRECTION_TOLERANCE:
        weights = np.where(min_distances > SAME_DIRECTION_TOLERANCE, min_distances, 0)
        candidate_idx = rng.choice(
            len(unit_vectors), size=2 + k.bit_length(), p=weights / weights.sum()
        )
        candidate_distances = np.minimum(
            min_distances, 1 - unit_vectors[candidate_idx] @ unit_vectors.T
        )
        best_candidate = candidate_distances.sum(axis=1).argmin()
        seed_idx.append(candidate_idx[best_candidate])
        min_distances = candidate_distances[best_candidate]
    return unit_vectors[seed_idx]


def sum_by_label(
    unit_vectors: np.ndarray, labels: np.ndarray, n_labels: int
) -> np.ndarray:
    """Sum the vectors for each label."""
    return (labels == np.arange(n_labels)[:, None]).astype(
        unit_vectors.dtype
    ) @ unit_vectors


def refine_centroids(
    unit_vectors: np.ndarray, centroids: np.ndarray, max_iter: int
) -> np.ndarray:
    """Run Lloyd iterations until the assignments stop changing or ``max_iter`` is reached."""
    labels = None
    for _ in range(max_iter):
        previous_labels = labels
        labels = (unit_vectors @ centroids.T).argmax(axis=1)
        if np.array_equal(previous_labels, labels):
            break
        new_centroids = normalize_rows(
            sum_by_label(unit_vectors, labels, len(centroids))
        )
        centroids = np.where(
            new_centroids.any(axis=1, keepdims=True), new_centroids, centroids
        )
    return centroids
