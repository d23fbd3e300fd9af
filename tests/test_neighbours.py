"""Tests for nearest-neighbour search against a brute-force baseline."""

import os
from collections import defaultdict

import numpy as np
import pytest

from linernotes.operators import neighbours
from linernotes.operators.neighbours import find_nearest_neighbours
from linernotes.plans import vectors
from linernotes.settings import BLOCK_VECTORS
from tests.support import assert_rows_equal, configured, create_df, load_unit_vectors


def _validate_and_compute_recall(rows, unit_vectors, k):
    """Validate (id, rank, neighbour, distance) rows and return recall@k against brute force."""
    neighbours_by_id = defaultdict(list)
    for query_id, *entry in sorted(rows):
        neighbours_by_id[query_id].append(entry)
    assert set(neighbours_by_id) == (
        set(unit_vectors) if len(unit_vectors) > 1 else set()
    )
    matrix = np.array(list(unit_vectors.values()))
    hits = []
    true_distances = dict(zip(unit_vectors, 1 - matrix @ matrix.T))
    for query_id, entries in neighbours_by_id.items():
        ranks, neighbour_ids, distances = zip(*entries)
        assert ranks == tuple(range(1, min(k, len(unit_vectors) - 1) + 1))
        assert len({query_id, *neighbour_ids}) == len(ranks) + 1
        assert list(distances) == sorted(distances)
        assert np.allclose(
            distances,
            [1 - unit_vectors[query_id] @ unit_vectors[n] for n in neighbour_ids],
            atol=1e-6,
        )
        hits += list(distances <= np.sort(true_distances[query_id])[len(ranks)] + 1e-6)
    return np.mean(hits) if hits else 1.0


def _measure_search_recall(spark, points, block, recall):
    df = create_df(spark, enumerate(points.tolist()), "id int, vector array<double>")
    with configured(spark, {BLOCK_VECTORS.key: block}):
        rows = find_nearest_neighbours(
            df, [], "id", points.shape[1], 5, recall
        ).collect()
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return _validate_and_compute_recall(rows, dict(enumerate(unit_vectors)), 5)


def test_exact_search_has_full_recall_on_deep_tree_with_many_duplicates(spark):
    points = np.random.default_rng(0).standard_normal((900, 6))
    points[::3] = points[0] * np.arange(1, 301)[:, None]
    assert _measure_search_recall(spark, points, block=40, recall=1) == 1


def test_approximate_search_reaches_target_recall_on_unclustered_vectors(spark):
    points = np.random.default_rng(1).standard_normal((3000, 48))
    assert 0.92 <= _measure_search_recall(spark, points, block=300, recall=0.95) < 1


def test_doubling_class_size_less_than_triples_comparisons(spark, monkeypatch):
    classes = load_unit_vectors(
        os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    ).values()
    distinct_vectors = np.unique(
        [vector for unit_vectors in classes for vector in unit_vectors.values()], axis=0
    )
    points = np.random.default_rng(2).permutation(distinct_vectors)
    comparisons = spark.sparkContext.accumulator(0)
    original_search = neighbours.nearest_members

    def counting_search(queries, members, **kwargs):
        comparisons.add(queries.num_rows * members.num_rows)
        return original_search(queries, members, **kwargs)

    monkeypatch.setattr(neighbours, "nearest_members", counting_search)
    comparison_counts = []
    for size in (len(points) // 2, len(points)):
        comparisons.value = 0
        assert (
            _measure_search_recall(
                spark, points[:size], block=1024, recall=vectors.RECALL
            )
            >= 0.9
        )
        comparison_counts.append(comparisons.value)
    assert comparison_counts[1] < 3 * comparison_counts[0]


def _check_sentence_neighbours(spark, data_dir):
    rows = vectors.approx_sentence_neighbours(spark, data_dir).collect()
    classes = {
        key: unit_vectors
        for key, unit_vectors in load_unit_vectors(data_dir).items()
        if None not in key
    }
    assert {row[:2] for row in rows} <= set(classes)
    for key, unit_vectors in classes.items():
        assert (
            _validate_and_compute_recall(
                [row[2:] for row in rows if row[:2] == key], unit_vectors, 10
            )
            >= 0.95
        )


def _check_similar_products(spark, data_dir):
    vector_sums = defaultdict(float)
    for (product_id, _), unit_vectors in load_unit_vectors(data_dir).items():
        vector_sums[product_id] += sum(unit_vectors.values())
    unit_vectors = {
        p: s / np.linalg.norm(s)
        for p, s in vector_sums.items()
        if p is not None and s.any()
    }
    rows = vectors.approx_similar_products(spark, data_dir).collect()
    assert _validate_and_compute_recall(rows, unit_vectors, 5) >= 0.95


@pytest.mark.parametrize("check", [_check_sentence_neighbours, _check_similar_products])
def test_recall_on_sample_data(spark, sample_dir, check):
    check(spark, sample_dir)


@pytest.mark.parametrize("check", [_check_sentence_neighbours, _check_similar_products])
def test_recall_on_edge_case_data(spark, awkward_dir, either_scale, check):
    check(spark, awkward_dir)


@pytest.mark.parametrize(
    "plan", [vectors.approx_sentence_neighbours, vectors.approx_similar_products]
)
def test_empty_tables_return_no_rows(spark, empty_dir, plan):
    assert_rows_equal(plan(spark, empty_dir), [])
