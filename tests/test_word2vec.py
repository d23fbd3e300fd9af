"""Test Word2Vec training quality and the invariants that hold for any trained model."""

import heapq
import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml.feature import Word2Vec
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from linernotes.jobs.shared_models import WORD_VECTOR_SCHEMA, build_shared_model_report
from linernotes.kernels import skip_gram
from linernotes.kernels.huffman import HuffmanTree
from linernotes.kernels.skip_gram import (
    SkipGramConfig,
    generate_context_pairs,
    train_model,
)
from linernotes.models.training_rounds import TrainingSchedule
from linernotes.models.word2vec import (
    WordModels,
    compute_class_distances,
    checkpoint_training_sentences,
)
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.operators.sentences import get_training_sentences
from linernotes.plans import inputs_sql as sql
from linernotes.plans import learned, study
from linernotes.sources.stored import StoredTable
from linernotes.sources.tables import read_reviews
from tests.support import (
    LARGE_SCALE_CONFIG,
    assert_rows_equal,
    configured,
    create_df,
    run_sql,
    to_tuples,
)

TOP_PRODUCT_SQL = sql.top_product_classes("reviews")
REQUESTED_PRODUCTS_SQL = sql.with_sentiment_class(
    "(SELECT * FROM reviews SEMI JOIN product_requests USING (product_id))"
)


def _tokens_by_class(data_dir, reviews_sql):
    sentences_sql = sql.training_sentences(reviews_sql)
    query = f"SELECT {sql.CLASS_KEYS}, list(tokens) FROM {sentences_sql} GROUP BY ALL"
    return {row[:2]: row[2] for row in to_tuples(run_sql(data_dir, query))}


def _cosine_distance_matrix(vectors):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return 1 - unit_vectors @ unit_vectors.T


def _average_distance(vectors):
    n = len(vectors)
    return (
        float(_cosine_distance_matrix(np.array(vectors)).sum() / n / (n - 1))
        if n > 1
        else None
    )


def test_context_pairs_stay_within_sentence_and_window():
    sentence_ids = np.repeat(np.arange(4), [1, 30, 2, 9])
    contexts, targets = generate_context_pairs(
        sentence_ids, 5, np.random.default_rng(0)
    )
    assert (sentence_ids[contexts] == sentence_ids[targets]).all()
    assert set(abs(contexts - targets)) == {1, 2, 3, 4, 5}
    assert set(targets) == set(range(1, 42))


def test_training_peak_memory_is_close_to_context_pair_size():
    corpus = pa.table(
        {"model_seed": [0] * 20_000, "normalized": ["a b c d e f g h i j"] * 20_000}
    )
    tracemalloc.start()
    try:
        train_model(corpus, SkipGramConfig())
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes / 200_000 < 100


def test_context_pairs_are_independent_of_chunk_size(monkeypatch):
    sentence_ids = np.repeat(np.arange(4), [1, 30, 2, 9])
    token_ids = np.arange(42, dtype=np.int32) % 11
    unchunked_pairs = generate_context_pairs(sentence_ids, 5, np.random.default_rng(0))
    monkeypatch.setattr(skip_gram, "_TOKENS_PER_PIECE", 4)
    chunked_pairs = generate_context_pairs(
        sentence_ids, 5, np.random.default_rng(0), token_ids
    )
    assert np.array_equal(chunked_pairs, token_ids[np.array(unchunked_pairs)])


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 6) | st.integers(1, 10**6), min_size=1, max_size=60))
def test_huffman_paths_form_optimal_prefix_code(word_counts):
    tree = HuffmanTree.of(*np.unique(word_counts, return_counts=True))
    paths = tree.paths(np.arange(len(word_counts))).to_pylist()
    heap, optimal_length = sorted(word_counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        optimal_length += merged
    assert (
        sum(n * len(path) for n, path in zip(sorted(word_counts), paths))
        == optimal_length
    )
    codes = sorted("".join(str(step % 2) for step in reversed(path)) for path in paths)
    assert not any(next_code.startswith(code) for code, next_code in pairwise(codes))


@pytest.mark.parametrize(
    "sentence", ["a", "a a a a a", "a b", "a b c", "a b c d " * 12]
)
def test_training_does_not_diverge_on_repetitive_text(sentence):
    n_copies = 100_000 // len(sentence.split())
    corpus = pa.table(
        {"model_seed": [0] * n_copies, "normalized": [sentence] * n_copies}
    )
    assert (
        np.abs(train_model(corpus, SkipGramConfig())["vector"].to_pylist()).max() < 20
    )


def _make_sentences_df(spark, texts):
    rows = [("R", 1, text) for text in texts]
    return create_df(
        spark, rows, "review_id string, sentence_pos int, normalized string"
    )


@pytest.mark.parametrize(
    "schedule",
    [TrainingSchedule(), TrainingSchedule(20_000, shards=2, shard_tokens=8000)],
)
def test_nearest_neighbours_share_a_topic(spark, schedule):
    rng = random.Random(0)
    texts = [
        " ".join(f"{topic}{rng.randrange(12)}" for _ in range(8))
        for topic in "abcd" * 2500
    ]
    words = (
        WordModels.fit(_make_sentences_df(spark, texts), schedule=schedule)
        .similar_words()
        .collect()
    )
    assert {row.word: row.n_uses for row in words} == Counter(" ".join(texts).split())
    assert all(
        neighbour[0] == row.word[0] for row in words for neighbour in row.neighbours
    )


def test_multi_round_model_is_independent_of_partitioning_and_plan(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefghijkl", k=5)) for _ in range(200)] + [
        "a copy"
    ] * 100

    def fit_vectors(sentences_df):
        return sorted(
            WordModels.fit(
                sentences_df, schedule=TrainingSchedule(700, shards=3)
            ).vectors.collect()
        )

    baseline = fit_vectors(_make_sentences_df(spark, texts))
    with configured(spark, LARGE_SCALE_CONFIG):
        repartitioned = fit_vectors(
            _make_sentences_df(spark, texts[::-1]).repartition(7)
        )
    assert np.allclose(
        [row.vector for row in baseline],
        [row.vector for row in repartitioned],
        atol=1e-6,
    )


def test_average_distance_is_stable_across_shard_counts(spark, sample_dir):
    sentences_df = get_training_sentences(
        assign_sentiment_classes(read_reviews(spark, sample_dir))
    )
    positive_df = checkpoint_training_sentences(
        sentences_df.where("sentiment = 'positive'"), ["sentiment"]
    )
    models = (
        WordModels.fit(positive_df, schedule=TrainingSchedule(shards=n))
        for n in (1, 64)
    )
    unsharded, sharded = (
        m.average_distances(positive_df, ["sentiment"]).first().avg_distance
        for m in models
    )
    assert unsharded != sharded and sharded == pytest.approx(unsharded, abs=0.025)


def test_stage_four_class_distances_are_close_to_mllib(spark, sample_dir):
    classes = _tokens_by_class(
        sample_dir, sql.top_product_classes(sql.CURATED_FILE_REVIEWS)
    )
    spread_pdf = study.word2vec_seed_spread(
        spark, sample_dir, seeds=range(1, 11)
    ).toPandas()
    for (_, sentiment), sentences in classes.items():
        mllib_distances = []
        for seed in spread_pdf.seed:
            shuffled = random.Random(seed).sample(sorted(sentences), len(sentences))
            tokens_df = create_df(
                spark, [(tokens,) for tokens in shuffled], "t array<string>"
            ).coalesce(1)
            estimator = Word2Vec(
                vectorSize=10, minCount=0, seed=seed, inputCol="t", outputCol="v"
            )
            vectors = (
                estimator.fit(tokens_df)
                .transform(tokens_df)
                .select(vector_to_array("v"))
                .toArrow()
            )
            mllib_distances.append(_average_distance(vectors[0].to_pylist()))
        assert spread_pdf[f"{sentiment}_distance"].mean() == pytest.approx(
            np.mean(mllib_distances), abs=0.075
        )


def test_average_distance_is_close_to_mllib(spark, sample_dir):
    sentences_df = get_training_sentences(
        assign_sentiment_classes(read_reviews(spark, sample_dir))
    )
    negative_df = sentences_df.where("sentiment = 'negative'").withColumn(
        "tokens", F.array_remove(F.split("normalized", " "), "")
    )
    estimator = Word2Vec(
        vectorSize=10, minCount=0, seed=1, inputCol="tokens", outputCol="v"
    )
    model = estimator.fit(negative_df)
    mllib_distance = _average_distance(
        [row.v for row in model.transform(negative_df).select("v").collect()]
    )
    actual_distance = (
        compute_class_distances(negative_df, ["sentiment"]).first().avg_distance
    )
    assert actual_distance == pytest.approx(mllib_distance, abs=0.1)


def test_seed_spread_matches_stage_four_with_same_seed(spark, awkward_dir):
    spread_pdf = study.word2vec_seed_spread(
        spark, awkward_dir, seeds=[3, -1, 8, 3]
    ).toPandas()
    spread_pdf = spread_pdf.set_index("seed")
    assert (
        sorted(spread_pdf.index) == [-1, 3, 8]
        and spread_pdf.positive_distance.is_unique
    )
    report_df = study.word2vec_similarity_report(
        spark, awkward_dir, how=SkipGramConfig(seed=8)
    )
    for row in report_df.collect():
        assert spread_pdf[f"n_{row.sentiment}"][8] == row.n_sentences
        assert spread_pdf[f"{row.sentiment}_distance"][8] == pytest.approx(
            row.avg_distance
        )
    gaps = spread_pdf.negative_distance - spread_pdf.positive_distance
    expected_stats = [gaps.mean(), gaps.std(), abs(gaps.mean()) / gaps.std()]
    assert np.allclose(spread_pdf.gap, gaps)
    assert np.allclose(
        spread_pdf[["mean_gap", "gap_stddev", "gap_to_noise"]], expected_stats
    )


def test_seed_spread_handles_unknown_product_and_empty_input(spark, empty_dir):
    unknown_product_df = study.word2vec_seed_spread(spark, empty_dir, "P", seeds=[1])
    assert_rows_equal(unknown_product_df, [("P", 1, 0, 0, *[None] * 6)])
    assert_rows_equal(study.word2vec_seed_spread(spark, empty_dir), [])


def test_sentence_vectors_are_means_of_word_vectors(spark, any_dir):
    classes = _tokens_by_class(any_dir, TOP_PRODUCT_SQL)
    word_rows = learned.word2vec_fit(spark, any_dir).collect()
    word_counts = Counter(
        (*c, word) for c, sentences in classes.items() for s in sentences for word in s
    )
    assert {row[:3]: row.n_uses for row in word_rows} == word_counts
    assert len({(*row[:2], *row.vector) for row in word_rows}) == len(word_rows)

    word_vectors = {row[:3]: row.vector for row in word_rows}
    assert_rows_equal(
        learned.word2vec_sentence_vectors(spark, any_dir).drop(
            "review_id", "sentence_pos"
        ),
        [
            (
                *class_key,
                tokens,
                np.mean(
                    [word_vectors[(*class_key, t)] for t in tokens], axis=0
                ).tolist(),
            )
            for class_key, sentences in classes.items()
            for tokens in sentences
        ],
    )


def test_center_and_neighbours_are_consistent_with_sentence_vectors(spark, any_dir):
    vectors_by_class = defaultdict(list)
    for row in learned.word2vec_sentence_vectors(spark, any_dir).collect():
        vectors_by_class[row[:2]].append(row.vector)
    expected = []
    for class_key, vectors in vectors_by_class.items():
        distances = _cosine_distance_matrix(np.array(vectors))
        nearest_distances = np.sort(distances[distances.sum(axis=1).argmin()])[
            :11
        ].tolist()
        expected += [
            (*class_key, rank, len(vectors), d)
            for rank, d in enumerate(nearest_distances)
        ]
    report_df = learned.word2vec_center_neighbours(spark, any_dir)
    assert_rows_equal(report_df.select(*report_df.columns[:4], "distance"), expected)


@pytest.mark.parametrize(
    ("plan", "reviews"),
    [
        (
            study.word2vec_similarity_report,
            sql.top_product_classes(sql.CURATED_FILE_REVIEWS),
        ),
        (learned.word2vec_requested_products, REQUESTED_PRODUCTS_SQL),
    ],
    ids=["one_product", "requested_products"],
)
def test_trains_one_model_per_class(spark, any_dir, plan, reviews):
    classes = _tokens_by_class(any_dir, reviews)
    rows = plan(spark, any_dir).collect()
    expected_sizes = [
        (*class_key, len(s), len(set().union(*s))) for class_key, s in classes.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected_sizes)
    for row in rows:
        assert (row.avg_distance is None) == (row.n_sentences == 1)
        if len(set(map(frozenset, classes[row[:2]]))) > 1:
            assert 0 < row.avg_distance <= row.n_sentences / (row.n_sentences - 1)


def test_model_is_independent_of_other_classes_and_row_order(spark, awkward_dir):
    sentences_df = get_training_sentences(
        assign_sentiment_classes(read_reviews(spark, awkward_dir))
    )
    keys = ["product_id", "sentiment"]
    is_hot_product = F.col("product_id") == "HOT"
    hot_only_df = compute_class_distances(
        sentences_df.where(is_hot_product).orderBy(F.desc("sentence")), keys
    )
    assert_rows_equal(
        hot_only_df,
        compute_class_distances(sentences_df, keys).where(is_hot_product).collect(),
    )


def test_shared_model_scores_are_consistent_with_saved_vectors(
    spark, awkward_dir, tmp_path, either_scale
):
    sentences_df = get_training_sentences(
        assign_sentiment_classes(read_reviews(spark, awkward_dir))
    )
    report_df = build_shared_model_report(sentences_df, str(tmp_path))
    models = defaultdict(dict)
    for row in StoredTable(spark, str(tmp_path), WORD_VECTOR_SCHEMA).read().collect():
        models[row.sentiment][row.word] = row.vector
    expected = []
    for (product, sentiment), sentences in _tokens_by_class(
        awkward_dir, sql.with_sentiment_class("reviews")
    ).items():
        sentence_vectors = [
            np.mean([models[sentiment][token] for token in tokens], axis=0)
            for tokens in sentences
        ]
        expected.append(
            (
                product,
                sentiment,
                len(sentences),
                len(models[sentiment]),
                _average_distance(sentence_vectors),
            )
        )
    assert_rows_equal(report_df, expected)


def test_shared_model_report_is_empty_without_sentences(spark, empty_dir):
    assert_rows_equal(learned.word2vec_shared_model_report(spark, empty_dir), [])


def test_similar_words_match_brute_force_nearest_neighbours(spark, any_dir):
    rows = learned.word2vec_similar_words(spark, any_dir).collect()
    expected_sql = f"""
        SELECT word, count(*)
        FROM (SELECT unnest({sql.TOKENS}) AS word FROM {sql.sentences("reviews")})
        GROUP BY word HAVING count(*) >= 5"""
    assert sorted(row[:2] for row in rows) == sorted(
        to_tuples(run_sql(any_dir, expected_sql))
    )
    word_to_index = {row.word: n for n, row in enumerate(rows)}
    for row, distances in zip(
        rows,
        _cosine_distance_matrix(np.reshape([row.vector for row in rows], (-1, 10))),
    ):
        assert np.allclose(row.distances, np.sort(distances)[1:6], atol=1e-8)
        neighbour_indices = [word_to_index[word] for word in row.neighbours]
        assert np.allclose(row.distances, distances[neighbour_indices], atol=1e-8)
