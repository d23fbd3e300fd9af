"""Tests for cosine distances against hand-computed values, and for custom encoders."""

import hashlib
import math

import numpy as np
import pytest
from pyspark.errors import PythonException

from linernotes.functions.vectors import cosine_distance, unit_cosine_distance
from linernotes.operators import similarity
from linernotes.operators.encoders import HashedEncoder, ModelEncoder, WordTableEncoder
from linernotes.operators.pairs import compute_distance_matrix
from linernotes.operators.vector_groups import VectorGroups
from linernotes.plans.study import sentence_similarity_report
from tests.support import assert_rows_equal, create_df

SCHEMA = "label int, id string, vector array<double>"
VECTORS = {"a": [1.0, 0.0], "b": [0.0, 1.0], "c": [1.0, 1.0], "d": [-1.0, 0.0]}
COSINE_DISTANCE_45_DEG = 1 - math.sqrt(0.5)
PAIRWISE_DISTANCE_SUM = 2 * (6 + COSINE_DISTANCE_45_DEG)


def _make_vector_groups(spark, vectors):
    df = create_df(
        spark, [(0, vector_id, vector) for vector_id, vector in vectors], SCHEMA
    )
    return VectorGroups.of(df, ["label"], ["id"], 2)


@pytest.mark.parametrize(
    "unusable", [[], [("z", [0.0, 0.0]), ("n", [math.nan, 1.0]), ("m", None)]]
)
def test_zero_nan_and_null_vectors_are_counted_but_not_ranked(spark, unusable):
    n = 4 + len(unusable)
    ranking = [("b", 0.0), ("c", COSINE_DISTANCE_45_DEG), ("a", 1.0), ("d", 1.0)]
    assert_rows_equal(
        similarity.center_report(
            _make_vector_groups(spark, [*VECTORS.items(), *unusable])
        ),
        [
            (0, rank, n, PAIRWISE_DISTANCE_SUM / n / (n - 1), *row)
            for rank, row in enumerate(ranking)
        ],
    )


def test_only_vector_in_group_is_center(spark):
    report = similarity.center_report(_make_vector_groups(spark, [("a", [3.0, 4.0])]))
    assert_rows_equal(report, [(0, 0, 1, None, "a", 0.0)])


def test_center_ranks_first_when_tied_with_smaller_ids(spark):
    vectors = [("a", [1, 1e-5]), ("b", [1, 1e-5]), *[("c", [1, 0])] * 4, ("d", [0, -1])]
    report = similarity.center_report(_make_vector_groups(spark, vectors), k=3)
    assert_rows_equal(report.select("place", "id"), enumerate("cabc"))


def test_cosine_distance_column_expressions(spark):
    rows = [([2.0, 0.0], [3.0, 3.0]), ([0.0, 0.0], [1.0, 0.0]), (None, [1.0, 0.0])]
    pairs = create_df(spark, rows, "a array<double>, b array<double>")
    assert_rows_equal(
        pairs.select(cosine_distance("a", "b", 2), unit_cosine_distance("a", "b")),
        [(COSINE_DISTANCE_45_DEG, -5.0), (0.0, 1.0), (0.0, None)],
    )


def test_distance_matrix_is_independent_of_tile_size(spark):
    points = np.random.default_rng(0).standard_normal((23, 2)).tolist()
    df = create_df(
        spark,
        [(n % 2, str(n), v) for n, v in enumerate([*points, None, [0, 0]])],
        SCHEMA,
    )
    expected = compute_distance_matrix(df, ["label"], "id", 2).collect()
    assert len(expected) == 13**2 + 12**2
    assert_rows_equal(compute_distance_matrix(df, ["label"], "id", 2, tile=2), expected)


def test_custom_python_model_matches_builtin_encoder(spark, sample_dir):
    def count_hashed_words(sentences):
        counts = np.zeros((len(sentences), 16))
        for row, sentence in zip(counts, sentences):
            for word in (
                "".join(c for c in sentence if c.isalnum() or c in "_ ").lower().split()
            ):
                row[int(hashlib.md5(word.encode()).hexdigest()[:8], 16) % 16] += 1
        return counts

    custom_encoder = ModelEncoder(
        lambda: count_hashed_words, dimensions=16, batch_size=3
    )
    assert_rows_equal(
        sentence_similarity_report(spark, sample_dir, encoder=custom_encoder),
        sentence_similarity_report(
            spark, sample_dir, encoder=HashedEncoder(16)
        ).collect(),
    )


def test_model_encoder_raises_on_dimension_mismatch(spark):
    encoder = ModelEncoder(
        lambda: lambda sentences: np.ones((len(sentences), 3)), dimensions=4
    )
    with pytest.raises(PythonException, match="vectors of 4"):
        encoder.encode(create_df(spark, [("Fine.",)], "sentence string")).collect()


def test_word_table_encoder_rejects_mixed_vector_lengths(spark):
    words = create_df(
        spark, [("a", [1.0]), ("b", [1.0, 2.0])], "word string, vector array<float>"
    )
    with pytest.raises(ValueError, match="one length"):
        WordTableEncoder(words)
