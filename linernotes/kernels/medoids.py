"""Diverse selection and k-medoids clustering for a single block of ``id`` and ``vector`` rows."""

import numpy as np
import pyarrow as pa

from linernotes.functions.vectors import DISTANCE_DECIMALS
from linernotes.kernels.arrow import (
    unique_id_indices,
    pairwise_cosine_distances,
    to_valid_unit_vectors,
)


def picks_of_block(
    block: pa.Table, dimensions: int, min_distance: float, max_picks: int
) -> pa.Table:
    """Greedily select the most central rows that are at least ``min_distance`` apart."""
    ids, unit_vectors, centrality_order = _load_block(block, dimensions)
    selected_idx, nearest_distances = _select_medoids(
        unit_vectors[centrality_order], min_distance, max_picks
    )
    return pa.table(
        {
            "pick_no": np.arange(1, len(selected_idx) + 1, dtype=np.int32),
            "id": ids.take(centrality_order[selected_idx]),
            "centrality_place": selected_idx + 1,
            "nearest_pick_distance": pa.array(
                nearest_distances, mask=np.isinf(nearest_distances)
            ),
        }
    )


def themes_of_block(
    block: pa.Table,
    dimensions: int,
    min_distance: float,
    max_themes: int,
    max_moves: int,
) -> pa.Table:
    """Assign each valid row a theme and centre using k-medoids, initialized by greedy selection."""
    ids, unit_vectors, centrality_order = _load_block(block, dimensions)
    center_idx = centrality_order[
        _select_medoids(unit_vectors[centrality_order], min_distance, max_themes)[0]
    ]
    labels, distances = _assign_to_centers(unit_vectors, center_idx)
    for _ in range(max_moves):
        previous_center_idx = center_idx.copy()
        for label in np.unique(labels):
            member_idx = np.flatnonzero(labels == label)
            avg_distances = pairwise_cosine_distances(
                unit_vectors[member_idx], unit_vectors[member_idx].mean(axis=0)
            )
            center_idx[label] = member_idx[avg_distances.argmin()]
        if np.array_equal(previous_center_idx, center_idx):
            break
        labels, distances = _assign_to_centers(unit_vectors, center_idx)
    return pa.table(
        {
            "id": ids,
            "theme_no": (labels + 1).astype(np.int32),
            "center_key": ids.take(center_idx[labels]),
            "distance": distances,
        }
    )


def _load_block(
    block: pa.Table, dimensions: int
) -> tuple[pa.ChunkedArray, np.ndarray, np.ndarray]:
    """Return the distinct valid ids, sorted, their unit vectors and a most-central-first order."""
    deduped = block.take(unique_id_indices(block["id"]))
    valid_idx, unit_vectors = to_valid_unit_vectors(deduped["vector"], dimensions)
    avg_distances = (len(unit_vectors) - unit_vectors @ unit_vectors.sum(axis=0)) / max(
        deduped.num_rows - 1, 1
    )
    return (
        deduped["id"].take(valid_idx),
        unit_vectors,
        avg_distances.round(DISTANCE_DECIMALS).argsort(kind="stable"),
    )


def _select_medoids(
    ranked_vectors: np.ndarray, min_distance: float, limit: int
) -> tuple[np.ndarray, np.ndarray]:
    """Select rows in rank order, returning each index and distance to the nearest earlier pick."""
    selected_idx, selected_distances = [], []
    nearest_distances = np.full(len(ranked_vectors), np.inf)
    while (
        len(selected_idx) < limit
        and (is_eligible := nearest_distances >= min_distance).any()
    ):
        idx = is_eligible.argmax()
        selected_idx.append(idx)
        selected_distances.append(nearest_distances[idx])
        nearest_distances = np.minimum(
            nearest_distances,
            pairwise_cosine_distances(ranked_vectors, ranked_vectors[idx]),
        )
        nearest_distances[idx] = -np.inf
    return np.array(selected_idx, np.int64), np.array(selected_distances)


def _assign_to_centers(
    unit_vectors: np.ndarray, center_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's nearest centre and the distance to it. Ties go to the first centre."""
    if not len(center_idx):
        return np.empty(0, np.int64), np.empty(0)
    distances = pairwise_cosine_distances(unit_vectors, unit_vectors[center_idx])
    return distances.argmin(axis=1), distances.min(axis=1)
