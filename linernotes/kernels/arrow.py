"""Conversions between Arrow columns and NumPy matrices, for work inside tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linernotes.functions.vectors import DISTANCE_DECIMALS


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """A column of complete vectors as a matrix with one row each, in the column's precision."""
    return (
        pc.list_flatten(vectors).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    )


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Like ``to_matrix``, in double precision and with every row scaled to length 1."""
    return normalize_rows(to_matrix(vectors, dimensions).astype(np.float64, copy=False))


def to_valid_unit_vectors(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """The positions of the vectors that have a direction, and those vectors scaled to length 1."""
    complete = np.flatnonzero(np.asarray(pc.list_value_length(vectors)) == dimensions)
    if len(complete) < len(vectors):
        vectors = vectors.take(complete)
    usable, units = _normalize_with_mask(
        to_matrix(vectors, dimensions).astype(np.float64, copy=False)
    )
    return complete[usable], units if usable.all() else units[usable]


def to_lists(matrix: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    """A matrix as a column with one list per row, and null in the ``missing`` rows."""
    present = np.ones(len(matrix), bool) if missing is None else ~missing
    offsets = np.r_[0, present.cumsum() * matrix.shape[1]].astype(np.int32)
    values = matrix if present.all() else matrix[present]
    return pa.ListArray.from_arrays(offsets, values.ravel(), mask=pa.array(~present))


def to_unit_lists(matrix: np.ndarray) -> pa.Array:
    """Like ``to_lists``, with every row scaled to length 1, or null if it has no direction."""
    usable, units = _normalize_with_mask(matrix)
    return to_lists(units, missing=~usable)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Every row scaled to length 1; zero rows stay zero."""
    return _normalize_with_mask(matrix)[1]


def _normalize_with_mask(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    lengths = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    usable = np.isfinite(lengths) & (lengths > 0)
    return usable, matrix / np.where(usable, lengths, 1)[:, None]


def pairwise_cosine_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One minus the dot product of every left row with every right row, at reporting precision."""
    return np.round(1 - left @ right.T, DISTANCE_DECIMALS) + 0.0


def tokenize_texts(normalized: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The distinct words of normalized texts, then every token's word number and text number."""
    pieces = pc.split_pattern(normalized, " ")
    flat = pc.list_flatten(pieces)
    is_word = pc.not_equal(flat, "")
    tokens = flat.filter(is_word).dictionary_encode()
    owners = pc.list_parent_indices(pieces).filter(is_word)
    return tokens.dictionary.to_pylist(), tokens.indices.to_numpy(), owners.to_numpy()


def unique_id_indices(ids: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The position of one row for each distinct id, by ascending id."""
    return np.unique(pc.rank(ids, tiebreaker="dense").to_numpy(), return_index=True)[1]
