"""Stub ONNX model for tests: an embedding layer followed by a fixed random dense layer."""

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

from linernotes.folders import create_file, new_scratch_path
from linernotes.models.neural import MODEL_FILE, TOKENIZER_FILE

DIMENSIONS = 512
_FLOAT, _INT64 = 1, 7


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _encode_varint(value >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""
    encoded = b""
    for field_number, value in fields:
        if isinstance(value, int):
            encoded += _encode_varint(field_number << 3) + _encode_varint(value)
        else:
            payload = value.encode() if isinstance(value, str) else value
            encoded += (
                _encode_varint(field_number << 3 | 2)
                + _encode_varint(len(payload))
                + payload
            )
    return encoded


def build_onnx_model(embeddings: np.ndarray, weights: np.ndarray) -> bytes:
    """Build a serialized ONNX model that computes ``tanh(embeddings[input_ids] @ weights)``."""

    def make_tensor(name: str, values: np.ndarray) -> bytes:
        shape = ((1, size) for size in values.shape)
        return _encode_message(
            *shape, (2, _FLOAT), (8, name), (9, values.astype("<f4").tobytes())
        )

    def make_node(op_type: str, inputs: list[str], output: str) -> bytes:
        return _encode_message(
            *((1, name) for name in inputs), (2, output), (4, op_type)
        )

    def make_value_info(name: str, elem_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, elem_type)))))
        )

    graph = _encode_message(
        (1, make_node("Gather", ["embeddings", "input_ids"], "embedded")),
        (1, make_node("MatMul", ["embedded", "weights"], "projected")),
        (1, make_node("Tanh", ["projected"], "token_vectors")),
        (2, "stand_in"),
        (5, make_tensor("embeddings", embeddings)),
        (5, make_tensor("weights", weights)),
        (11, make_value_info("input_ids", _INT64)),
        (12, make_value_info("token_vectors", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 17))))


def dense_weights(input_dim: int) -> np.ndarray:
    """Return the seeded random weights of the dense layer."""
    return np.random.default_rng(0).normal(0, input_dim**-0.5, (input_dim, DIMENSIONS))


def write_onnx_model(spark: SparkSession, words: list[str], vectors: np.ndarray) -> str:
    """Write the model and its tokenizer to a new shared directory and return the path."""
    vocabulary = {word: index for index, word in enumerate(["[UNK]", *words])}
    tokenizer = Tokenizer(models.WordLevel(vocabulary, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    embeddings = np.vstack([np.zeros(vectors.shape[1]), vectors])

    model_dir = new_scratch_path(spark, "network")
    model_bytes = build_onnx_model(embeddings, dense_weights(vectors.shape[1]))
    create_file(spark, f"{model_dir}/{MODEL_FILE}", model_bytes)
    create_file(spark, f"{model_dir}/{TOKENIZER_FILE}", tokenizer.to_str().encode())
    return model_dir
