"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

import numpy as np
import pyarrow as pa

from linernotes.kernels.arrow import to_lists, normalize_rows
from linernotes.llm.common.components import union_roots
from linernotes.llm.vector_dedup import (
    Quantiser,
    QuantiserSettings,
    find_near_duplicate_vectors,
)
from tests.llm.made_up import make_invalid_vectors, table
from tests.support import assert_rows_equal


def _brute_force_dedup(matrix):
    unit_vectors = normalize_rows(matrix.astype(np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = np.arange(len(matrix))
    union_roots(roots, *np.nonzero(adjacency))
    degrees = (adjacency.sum(axis=1) - 1).tolist()
    return [(n, degrees[n], root, root == n) for n, root in enumerate(roots.tolist())]


def _rotate_vectors(rng, unit_vectors, cosine):
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def _probe_matrix(quantiser, unit_vectors):
    """Return a boolean matrix marking pairs where either vector probes the other's inverted list."""
    batches = quantiser.encode([pa.record_batch({"embedding": to_lists(unit_vectors)})])
    encoded = pa.Table.from_batches(batches)
    probed = np.zeros((len(unit_vectors), len(quantiser.centroids)), bool)
    for row, list_ids in zip(probed, encoded["probes"].to_pylist()):
        row[list_ids] = True
    is_candidate = probed[:, encoded["home"].to_numpy()]
    return is_candidate | is_candidate.T


def test_probes_reach_target_recall_on_held_out_vectors():
    rng = np.random.default_rng(3)
    sample, held_out = np.split(
        normalize_rows(rng.standard_normal((12_000, 64))), [9000]
    )
    quantiser = Quantiser.fit(sample, 220, 0.9, QuantiserSettings(recall=0.99))
    is_candidate = _probe_matrix(
        quantiser, np.vstack([held_out, _rotate_vectors(rng, held_out, 0.9)])
    )
    assert (
        is_candidate.diagonal(len(held_out)).mean() >= 0.98
        and is_candidate.mean() < 0.1
    )


def test_probes_cover_all_pairs_in_cluster_spanning_many_lists():
    rng = np.random.default_rng(4)
    unit_vectors = normalize_rows(rng.standard_normal((6000, 64)))
    unit_vectors[:2000] = _rotate_vectors(rng, unit_vectors[[0] * 2000], 0.99)
    quantiser = Quantiser.fit(unit_vectors, 120, 0.9, QuantiserSettings())
    assert _probe_matrix(quantiser, unit_vectors[:2000]).all()


def test_lookup_table_filter_keeps_all_matches_with_few_false_positives():
    rng = np.random.default_rng(0)
    unit_vectors = normalize_rows(rng.standard_normal((3000, 60)))
    quantiser = Quantiser.fit(unit_vectors, 1, 0.9, QuantiserSettings())
    (encoded,) = quantiser.encode(
        [pa.record_batch({"embedding": to_lists(unit_vectors[:500])})]
    )
    codes = np.array([list(code) for code in encoded["codes"].to_pylist()])
    estimates = quantiser.estimates(
        0, codes, _rotate_vectors(rng, unit_vectors[:500], 0.9)
    )
    passes_filter = estimates >= encoded["bar"].to_numpy()[:, None]
    assert passes_filter.diagonal().all() and passes_filter.mean() < 0.01


def test_dedup_handles_duplicates_chains_and_invalid_rows_with_small_tiles(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((200, 20)))
    cluster = _rotate_vectors(rng, base[[0] * 150], 0.995)
    angles = np.arange(1, 4)[:, None] * 0.3
    chain = np.cos(angles) * base[1] + np.sin(angles) * _rotate_vectors(
        rng, base[[1]], 0.0
    )
    matrix = np.vstack(
        [base, cluster, chain, base[[2] * 100], 1e20 * base[[2]], cluster[:3]]
    )
    matrix = matrix.astype(np.float32)
    rows = list(enumerate(matrix.tolist()))
    invalid_rows = list(enumerate(make_invalid_vectors(rows[0][1]) * 2, start=1000))
    vectors_df = table(
        spark, "embeddings", [*rows, *invalid_rows, rows[2], (None, rows[0][1])]
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, 0.9, QuantiserSettings(recall=1, cell_rows=40)
    )
    assert_rows_equal(
        result_df,
        _brute_force_dedup(matrix) + [(n, 0, n, True) for n, _ in invalid_rows],
    )


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((1500, 64)))
    neighbors = _rotate_vectors(rng, base[:1000], 0.9001), _rotate_vectors(
        rng, base[1000:], 0.8999
    )
    matrix = np.vstack([base, *neighbors]).astype(np.float32)
    result_df = find_near_duplicate_vectors(
        table(spark, "embeddings", enumerate(matrix.tolist()))
    )
    matched_rows = {tuple(row) for row in result_df.collect() if row.n_links}
    assert (
        matched_rows <= set(_brute_force_dedup(matrix))
        and len(matched_rows) >= 0.97 * 2000
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows_equal(find_near_duplicate_vectors(table(spark, "embeddings", [])), [])
