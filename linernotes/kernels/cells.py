"""Kernels for nearest-neighbour search: split a cell, route rows to children, search a leaf."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linernotes.kernels.arrow import to_lists, to_unit_matrix
from linernotes.kernels.kmeans import SAME_DIRECTION_TOLERANCE, refine_centroids

_MAX_CHILDREN = 128
_CHILDREN_PER_BLOCK = 4
_KMEANS_STEPS = 8

# Queries are scored in batches of this size so that the score matrix fits in the CPU cache.
_QUERIES_PER_MATMUL = 256


def fit_children(drawn: pa.Table, block: int, dimensions: int, k: int) -> pa.Table:
    """Fit child centroids for a cell of ``count`` members, using the sample in ``drawn``.

    Centroids that might end up with ``k`` members or fewer are dropped, provided at least two
    others remain.
    """
    unit_vectors = to_unit_matrix(drawn.sort_by("id")["vector"], dimensions)
    n_children = min(
        _MAX_CHILDREN, _CHILDREN_PER_BLOCK * drawn["count"][0].as_py() // block
    )
    seed_idx = np.random.default_rng(0).permutation(len(unit_vectors))[:n_children]
    centroids = refine_centroids(unit_vectors, unit_vectors[seed_idx], _KMEANS_STEPS)
    has_enough_members = (_gap_to_best_score(unit_vectors @ centroids.T) == 0).sum(
        axis=0
    ) > k
    if has_enough_members.sum() > 1:
        centroids = centroids[has_enough_members]
    return pa.table({"child": np.arange(len(centroids)), "vector": to_lists(centroids)})


def choose_children(rows: pa.Table, children: pa.Table, dimensions: int) -> pa.Table:
    """Route each row to its nearest child cell and replicate it to any others within ``reach``.

    A row's ``gap`` to a child is its distance to the hyperplane bisecting that child's centroid and
    the nearest centroid. This is a lower bound on its distance to any member of the child.
    """
    centroids = to_unit_matrix(children.sort_by("child")["vector"], dimensions)
    scores = to_unit_matrix(rows["vector"], dimensions) @ centroids.T
    score_gaps = _gap_to_best_score(scores)
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * centroids @ centroids.T, SAME_DIRECTION_TOLERANCE)
    )
    boundary_distances = score_gaps / centroid_distances[scores.argmax(axis=1)]
    is_routed = boundary_distances < rows["reach"].to_numpy()[:, None]

    # Break ties with the row's salt (``lot``), which spreads duplicate vectors over many cells.
    cumulative_ties = (score_gaps == 0).cumsum(axis=1)
    selected_tie = rows["lot"].to_numpy()[:, None] % cumulative_ties[:, -1:]
    is_routed[
        np.arange(len(is_routed)), (cumulative_ties > selected_tie).argmax(axis=1)
    ] = True

    row_idx, child_idx = np.nonzero(is_routed)
    routed = {
        name: rows[name].take(row_idx) for name in rows.column_names if name != "lot"
    }
    routed["cell"] = pc.binary_join_element_wise(
        routed["cell"], pc.cast(child_idx, pa.string()), "/"
    )
    routed["gap"] = np.maximum(
        routed["gap"].to_numpy(), boundary_distances[row_idx, child_idx]
    )
    return pa.table(routed)


def nearest_members(
    queries: pa.Table, members: pa.Table, dimensions: int, k: int
) -> pa.Table:
    """Find each query's ``k`` nearest members, excluding self-matches if both are one table."""
    is_self_join = queries is members
    member_vectors = to_unit_matrix(members["vector"], dimensions)
    query_vectors = (
        member_vectors
        if is_self_join
        else to_unit_matrix(queries["vector"], dimensions)
    )
    k = min(k, len(member_vectors) - is_self_join)
    neighbor_idx = np.empty((len(query_vectors), k), np.int64)
    similarities = np.empty((len(query_vectors), k))
    for start in range(0, len(query_vectors), _QUERIES_PER_MATMUL):
        scores = query_vectors[start : start + _QUERIES_PER_MATMUL] @ member_vectors.T
        rows = np.arange(len(scores))
        if is_self_join:
            scores[rows, start + rows] = -np.inf
        for rank in range(k):
            neighbor_idx[start + rows, rank] = best_idx = scores.argmax(axis=1)
            similarities[start + rows, rank] = scores[rows, best_idx]
            scores[rows, best_idx] = -np.inf
    return (
        queries.select(["root", "id", "gap"])
        .take(np.repeat(np.arange(len(query_vectors)), k))
        .append_column(
            "place",
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(query_vectors))),
        )
        .append_column("neighbour", members["id"].take(neighbor_idx.ravel()))
        .append_column("distance", pa.array(1 - similarities.ravel()))
    )


def _gap_to_best_score(scores: np.ndarray) -> np.ndarray:
    """Return each score's gap to its row maximum, or 0 for ties within floating-point tolerance."""
    return np.maximum(
        scores.max(axis=1, keepdims=True) - scores - SAME_DIRECTION_TOLERANCE, 0
    )
