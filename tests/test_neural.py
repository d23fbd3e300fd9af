"""Tests for ONNX encoder batching, pooling and the similarity report, using stub networks."""

import re
from types import SimpleNamespace

import numpy as np
import onnxruntime
import pyarrow.parquet as pq
import pytest
import tokenizers

from linernotes.models.neural import load_model, load_onnx_encoder
from linernotes.plans import inputs_sql as sql
from linernotes.plans.study import sentence_similarity_report
from linernotes.sources.tables import table_path
from tests import stand_in_network as network
from tests.support import create_df, run_sql, to_tuples

VOCABULARY = {"[START]": 0, "loud": 1, "soft": 2}
MAX_TOKENS = 5


class CountingNetwork:
    """Fake inference session that one-hot encodes tokens, so pooling yields token frequencies."""

    def __init__(self, *_):
        pass

    def get_inputs(self):
        return [
            SimpleNamespace(name="input_ids"),
            SimpleNamespace(name="attention_mask"),
        ]

    def run(self, _, inputs):
        assert inputs["input_ids"].shape[1] <= MAX_TOKENS
        return [np.eye(len(VOCABULARY))[inputs["input_ids"]]]


def test_pooling_counts_each_token_once_and_ignores_padding(monkeypatch):
    tokenizer = tokenizers.Tokenizer(tokenizers.models.WordLevel(VOCABULARY))
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        single="[START] $A", special_tokens=[("[START]", 0)]
    )
    tokenizer.enable_truncation(3)
    monkeypatch.setattr(onnxruntime, "InferenceSession", CountingNetwork)
    encode = load_model(b"", tokenizer.to_str().encode(), len(VOCABULARY), MAX_TOKENS)
    vectors = encode(["soft", "loud " * 9 + "soft"] * 50)
    assert np.allclose(
        vectors, [np.array([1, 0, 1]) / 2, np.array([3, 9, 1]) / 13] * 50
    )


def _expected_sentence_vector(sentence, word_vectors):
    tokens = re.findall(r"\w+|[^\w\s]+", sentence.lower())
    token_vectors = np.array(
        [word_vectors[token] for token in tokens if token in word_vectors]
    )
    if not len(token_vectors):
        return np.zeros(network.DIMENSIONS)
    pooled = np.tanh(token_vectors @ network.dense_weights(token_vectors.shape[1])).sum(
        axis=0
    )
    return pooled / np.linalg.norm(pooled)


def test_long_sentences_are_not_truncated(spark):
    word_vectors = dict(zip(["loud", "soft", "end"], np.eye(3)))
    model_dir = network.write_onnx_model(spark, list(word_vectors), np.eye(3))
    sentences = ["Loud.", "loud soft " * 100 + "end " * 35, "unknown", " "]
    df = create_df(
        spark, [(sentence,) for sentence in sentences], "sentence string"
    ).coalesce(1)
    for row in load_onnx_encoder(spark, model_dir, max_tokens=16).encode(df).collect():
        assert np.allclose(
            row.unit or 0,
            _expected_sentence_vector(row.sentence, word_vectors),
            atol=1e-6,
        )


def test_similarity_report_matches_brute_force(spark, sample_dir):
    word_vectors = dict(
        to_tuples(pq.read_table(table_path(sample_dir, "encoder_words")))
    )
    model_dir = network.write_onnx_model(
        spark, list(word_vectors), np.array([*word_vectors.values()])
    )
    encoder = load_onnx_encoder(spark, model_dir, network.DIMENSIONS)
    report = sorted(
        sentence_similarity_report(spark, sample_dir, encoder=encoder).collect()
    )
    sentences_sql = sql.sentences(sql.top_product_classes(sql.CURATED_FILE_REVIEWS))
    query = f"SELECT sentiment, list(sentence) FROM {sentences_sql} GROUP BY sentiment"
    for sentiment, sentences in to_tuples(run_sql(sample_dir, query)):
        unit_vectors = np.array(
            [
                _expected_sentence_vector(sentence, word_vectors)
                for sentence in sentences
            ]
        )
        unit_vectors = unit_vectors[unit_vectors.any(axis=1)]
        distances = 1 - unit_vectors @ unit_vectors.T
        n = len(sentences)
        rows = [row for row in report if row.sentiment == sentiment]
        assert rows[0].avg_distance == pytest.approx(
            distances.sum() / n / (n - 1), abs=1e-5
        )
        nearest_distances = np.sort(distances[distances.sum(axis=1).argmin()])[:11]
        assert [row.distance for row in rows] == pytest.approx(
            nearest_distances, abs=1e-5
        )
