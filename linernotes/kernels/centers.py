"""Vectorized search for the centres and their neighbours in many small groups of unit vectors."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linernotes.functions.vectors import DISTANCE_DECIMALS
from linernotes.kernels.arrow import to_lists, to_matrix


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rechunk batches into tables that end on group boundaries. Groups must be contiguous."""
    buffered = []
    for batch in batches:
        if last_start := np.flatnonzero(_group_start_mask(batch, keys)).max(initial=0):
            yield pa.Table.from_batches([*buffered, batch[:last_start]])
            buffered = []
        buffered.append(batch[last_start:])
    if buffered:
        yield pa.Table.from_batches(buffered)


def find_centers_and_neighbors(
    table: pa.Table,
    keys: Sequence[str],
    id_columns: Sequence[str],
    dimensions: int,
    k: int,
) -> pa.Table:
    """Return each group's centre (medoid) at ``place`` 0, followed by its ``k`` nearest neighbours.

    Groups must be contiguous, with their vectors in the ``unit`` column. Each output row has its
    ``distance`` to the centre and its ``total_distance`` to the rest of its group.
    """
    group_idx = _group_start_mask(table, keys).cumsum()
    group_sizes = np.bincount(group_idx)
    unit_vectors = to_matrix(table["unit"], dimensions)
    has_vector = np.asarray(table["unit"].is_valid())
    valid_rows = table.select([*keys, *id_columns]).filter(has_vector)
    valid_groups, group_starts, group_idx = np.unique(
        group_idx[has_vector], return_index=True, return_inverse=True
    )
    n_rows = group_sizes[valid_groups]
    n_valid = np.bincount(group_idx)
    tie_rank = (
        pc.sort_indices(valid_rows, [(name, "ascending") for name in id_columns])
        .to_numpy()
        .argsort()
    )

    group_sums = np.add.reduceat(unit_vectors, group_starts)
    n_others = np.maximum(n_rows - 1, 1)
    group_avg_distances = _round_distances(
        (n_valid**2.0 - np.vecdot(group_sums, group_sums)) / (n_rows * n_others)
    )
    total_distances = n_valid[group_idx] - np.vecdot(
        unit_vectors, group_sums[group_idx]
    )
    row_avg_distances = _round_distances(total_distances / n_others[group_idx])
    center_idx = np.lexsort((tie_rank, row_avg_distances, group_idx))[group_starts][
        group_idx
    ]
    distances = _round_distances(1 - np.vecdot(unit_vectors, unit_vectors[center_idx]))

    row_idx = np.arange(len(unit_vectors))
    ranks = row_idx - group_starts[group_idx]
    selected_idx = np.lexsort((tie_rank, distances, row_idx != center_idx, group_idx))[
        ranks <= k
    ]
    n_sentences = n_rows[group_idx[selected_idx]]
    return pa.table(
        {
            **{name: valid_rows[name].take(selected_idx) for name in keys},
            "place": ranks[ranks <= k].astype(np.int32),
            "n_sentences": n_sentences,
            "avg_distance": pa.array(
                group_avg_distances[group_idx[selected_idx]], mask=n_sentences < 2
            ),
            **{name: valid_rows[name].take(selected_idx) for name in id_columns},
            "distance": distances[selected_idx],
            "total_distance": total_distances[selected_idx],
            "unit": to_lists(unit_vectors[selected_idx]),
        }
    )


def _group_start_mask(
    rows: pa.RecordBatch | pa.Table, keys: Sequence[str]
) -> np.ndarray:
    is_group_start = np.zeros(rows.num_rows, bool)
    for name in keys:
        is_group_start[1:] |= np.asarray(
            pc.not_equal(rows[name][1:], rows[name][:-1]), bool
        )
    return is_group_start


def _round_distances(distances: np.ndarray) -> np.ndarray:
    return np.round(distances, DISTANCE_DECIMALS) + 0.0
