"""Test graph-based nearest-neighbour search against brute-force search."""

import numpy as np
import pytest

from linernotes.kernels.arrow import normalize_rows
from linernotes.llm.graph_search import (
    NO_NODE,
    GraphIndex,
    GraphSettings,
    beam_search,
    build_graph,
    robust_prune,
)
from tests.llm.made_up import make_invalid_vectors, table
from tests.support import assert_rows_equal


def _brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        order = [
            row for row in np.lexsort((ids, -scores))[: k + 1] if ids[row] != query_id
        ]
        for rank, row in enumerate(order[:k], 1):
            yield query_id, rank, int(ids[row]), float(scores[row])


@pytest.mark.parametrize(("alpha", "expected"), [(1.0, [1, 3]), (3.0, [1, 3, 2])])
def test_robust_prune_prefers_diverse_neighbours_and_relaxes_with_alpha(
    alpha, expected
):
    points = np.array([[0, 0], [1, 0], [2, 0], [0, 3]], np.float32)
    (neighbours,) = robust_prune(
        points, np.array([0]), np.array([[2, NO_NODE, 3, 1]]), 4, alpha
    )
    assert neighbours.tolist() == expected + [NO_NODE] * (4 - len(expected))


def test_beam_search_expands_few_nodes_and_keeps_recall_with_near_duplicates():
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3000, 16))
    points[::3] = points[0] + 0.02 * rng.standard_normal((1000, 16))
    points = normalize_rows(points).astype(np.float32)
    queries = normalize_rows(rng.standard_normal((50, 16))).astype(np.float32)
    beam, expanded = beam_search(
        points, build_graph(points, GraphSettings()), queries, 30
    )
    ground_truth = (queries @ points.T).argsort(axis=1)[:, -10:]
    assert (ground_truth[:, :, None] == beam[:, None]).any(axis=2).mean() >= 0.95
    assert (expanded != NO_NODE).sum(axis=1).max() < 100


def test_inner_product_recall_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    matrix = rng.standard_normal((3000, 48)) * rng.lognormal(0, 0.7, (3000, 1))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist()))
    embeddings_df = table(spark, "embeddings", vectors.items())
    index = GraphIndex.build(
        embeddings_df, GraphSettings(shard_rows=1000, min_shards=1)
    )
    results = index.search(
        embeddings_df.filter("vec_id % 20 = 0"), 20, block_rows=80
    ).collect()
    ground_truth = {
        (row[0], row[2])
        for row in _brute_force_neighbours(vectors, range(0, 3000, 20), 20)
    }
    assert index.n_shards == 3 and len(results) == len(ground_truth)
    assert (
        np.mean([(row.query_id, row.vec_id) in ground_truth for row in results]) >= 0.95
    )
    exact_scores = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in results
    ]
    assert [row.score for row in results] == pytest.approx(exact_scores, rel=1e-12)


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_vectors = (
        np.random.default_rng(2).standard_normal((30, 6)).astype(np.float32).tolist()
    )
    vectors = dict(enumerate(valid_vectors + [valid_vectors[0]] * 90, start=-5))
    invalid_rows = list(enumerate(make_invalid_vectors(valid_vectors[0]), start=500))
    df = table(
        spark,
        "embeddings",
        [
            *vectors.items(),
            *invalid_rows,
            (None, valid_vectors[1]),
            (-5, valid_vectors[0]),
        ],
    )
    index = GraphIndex.build(df)
    for k in (4, 500):
        assert_rows_equal(
            index.search(df, k), _brute_force_neighbours(vectors, vectors, k)
        )


@pytest.mark.parametrize("n_rows", [0, 40])
def test_reloaded_index_serves_new_queries(spark, tmp_path, n_rows):
    matrix = (
        np.random.default_rng(3).standard_normal((n_rows + 1, 6)).astype(np.float32)
    )
    *indexed_rows, query = enumerate(matrix.tolist())
    GraphIndex.build(table(spark, "embeddings", indexed_rows)).save(
        str(tmp_path / "index")
    )
    index = GraphIndex.load(spark, str(tmp_path / "index"))
    result_df = index.search(table(spark, "embeddings", [query]), 5)
    assert_rows_equal(
        result_df, _brute_force_neighbours(dict([*indexed_rows, query]), [n_rows], 5)
    )


def test_empty_input_returns_no_neighbours(spark):
    embeddings_df = table(spark, "embeddings", [])
    assert_rows_equal(GraphIndex.build(embeddings_df).search(embeddings_df, 20), [])
