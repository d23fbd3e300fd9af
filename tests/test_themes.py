"""Test per-class theme clustering against a brute-force reference, and corpus-wide clustering."""

from collections import defaultdict

import numpy as np
import pytest

from linernotes.models.clustering import cluster_vectors
from linernotes.plans import vectors, vectors_sql
from tests.support import (
    assert_rows_equal,
    create_df,
    run_sql,
    load_unit_vectors,
    to_tuples,
)


def _brute_force_themes(data_dir):
    seed_keys = defaultdict(list)
    seed_rows = to_tuples(run_sql(data_dir, vectors_sql.DIVERSE_PICKS))
    for product, sentiment, _, key, *_ in sorted(seed_rows):
        seed_keys[product, sentiment].append(key)
    for class_key, unit_vectors in load_unit_vectors(data_dir).items():
        if None in class_key:
            continue
        keys, matrix = list(unit_vectors), np.array(list(unit_vectors.values()))
        distances = 1 - matrix @ matrix.T
        medoids = [keys.index(key) for key in seed_keys[class_key][:3]]
        for _ in range(10):
            labels = distances[:, medoids].round(9).argmin(axis=1)
            for label in set(labels):
                members = np.flatnonzero(labels == label)
                mean_distances = (
                    distances[np.ix_(members, members)].mean(axis=1).round(9)
                )
                medoids[label] = members[mean_distances.argmin()]
        for key, row in zip(keys, distances[:, medoids].round(9)):
            yield *class_key, key, int(row.argmin()) + 1, keys[
                medoids[row.argmin()]
            ], float(row.min())


@pytest.mark.parametrize("folder", ["sample_dir", "empty_dir"])
def test_class_themes_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_rows_equal(
        vectors.class_themes(spark, data_dir), _brute_force_themes(data_dir)
    )


def test_class_themes_match_brute_force_on_edge_cases(spark, awkward_dir, either_scale):
    assert_rows_equal(
        vectors.class_themes(spark, awkward_dir), _brute_force_themes(awkward_dir)
    )


def _assert_converged(result, unit_vectors, n_themes):
    rows = result.collect()
    assert sorted(row[0] for row in rows) == sorted(unit_vectors)
    matrix = np.array([unit_vectors[row[0]] for row in rows])
    labels = np.array([row.theme_no - 1 for row in rows])
    assert set(labels) == set(range(n_themes))
    cluster_sums = np.array(
        [matrix[labels == label].sum(axis=0) for label in range(n_themes)]
    )
    distances = 1 - matrix @ cluster_sums.T / np.linalg.norm(cluster_sums, axis=1)
    assigned_distances = distances[np.arange(len(rows)), labels]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances, abs=1e-8)
    assert np.mean(assigned_distances - distances.min(axis=1) <= 0.001) >= 0.99


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_corpus_themes_converge(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    unit_vectors = {
        key: vector
        for group in load_unit_vectors(data_dir).values()
        for key, vector in group.items()
    }
    _assert_converged(vectors.corpus_themes(spark, data_dir), unit_vectors, 20)


@pytest.mark.parametrize(("n_directions", "n_themes"), [(3, 3), (200, 6)])
def test_clustering_finds_all_themes_despite_many_duplicates(
    spark, n_directions, n_themes
):
    directions = np.random.default_rng(0).standard_normal((n_directions, 4))
    points = np.vstack([directions, directions[0] * np.arange(1, 400)[:, None]])
    points_df = create_df(
        spark, enumerate(points.tolist()), "id int, vector array<double>"
    )
    unit_vectors = dict(
        enumerate(points / np.linalg.norm(points, axis=1, keepdims=True))
    )
    _assert_converged(cluster_vectors(points_df, "id", 4, k=6), unit_vectors, n_themes)


def test_clustering_raises_when_not_converged(spark):
    points = np.random.default_rng(1).standard_normal((2000, 30))
    points_df = create_df(
        spark, enumerate(points.tolist()), "id int, vector array<double>"
    )
    with pytest.raises(RuntimeError, match="unsettled"):
        cluster_vectors(points_df, "id", 30, k=6, max_passes=1)


def test_empty_corpus_has_no_themes(spark, empty_dir):
    assert_rows_equal(vectors.corpus_themes(spark, empty_dir), [])
