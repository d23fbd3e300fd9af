"""A pretrained neural sentence encoder in ONNX format, run on the executors.

The optional ``onnxruntime`` and ``tokenizers`` packages must be installed on the executors.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import SparkSession

from linernotes.operators.encoders import ModelEncoder

MODEL_FILE = "model.onnx"
TOKENIZER_FILE = "tokenizer.json"

_MAX_FILE_BYTES = 512 * 1024 * 1024
_INFERENCE_BATCH_SIZE = 64


def load_onnx_encoder(
    spark: SparkSession, folder: str, dimensions: int = 512, max_tokens: int = 256
) -> ModelEncoder:
    """Load an encoder from a folder containing ``model.onnx`` and ``tokenizer.json``.

    The model takes ``input_ids``, ``attention_mask`` and optionally ``token_type_ids``. Its first
    output must be either sentence embeddings or token embeddings, which are mean-pooled. Sentences
    longer than ``max_tokens`` are not truncated: they are encoded in consecutive windows whose
    embeddings are averaged.
    """
    file_contents = (
        _read_file_bytes(spark, f"{folder}/{name}")
        for name in (MODEL_FILE, TOKENIZER_FILE)
    )
    broadcast_files = spark.sparkContext.broadcast(tuple(file_contents))
    return ModelEncoder(
        lambda: load_model(*broadcast_files.value, dimensions, max_tokens), dimensions
    )


def _read_file_bytes(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    row = file_df.filter(file_df["length"] <= _MAX_FILE_BYTES).select("content").first()
    if row is None:
        raise ValueError(
            f"{path} is empty or too large to broadcast; load it in a ModelEncoder."
        )
    return bytes(row.content)


def load_model(
    model_bytes: bytes, tokenizer_json: bytes, dimensions: int, max_tokens: int
) -> Callable[[list[str]], np.ndarray]:
    """Load the model for one task and return a function that embeds raw sentences."""
    try:
        import onnxruntime
        from tokenizers import Tokenizer
    except ImportError as error:
        raise ImportError(
            "The neural encoder needs onnxruntime and tokenizers."
        ) from error

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    window_size = max_tokens - tokenizer.num_special_tokens_to_add(is_pair=False)
    options = onnxruntime.SessionOptions()
    options.intra_op_num_threads = 1
    session = onnxruntime.InferenceSession(model_bytes, options)

    def encode(sentences: list[str]) -> np.ndarray:
        windows = []
        for sentence_idx, sentence in enumerate(sentences):
            encoding = tokenizer.encode(sentence, add_special_tokens=False)
            encoding.truncate(window_size)
            sequences = (
                tokenizer.post_process(chunk).ids
                for chunk in (encoding, *encoding.overflowing)
            )
            windows += [(sentence_idx, ids) for ids in sequences if ids]
        # Sort by length to minimize padding within each batch.
        windows.sort(key=lambda window: len(window[1]))
        sums = np.zeros((len(sentences), dimensions))
        n_tokens = np.zeros(len(sentences))
        for start in range(0, len(windows), _INFERENCE_BATCH_SIZE):
            sentence_indices, batch = zip(
                *windows[start : start + _INFERENCE_BATCH_SIZE]
            )
            for sentence_idx, ids, vector in zip(
                sentence_indices, batch, _run_inference(session, batch)
            ):
                sums[sentence_idx] += len(ids) * vector.astype(np.float64)
                n_tokens[sentence_idx] += len(ids)
        return sums / np.maximum(n_tokens, 1)[:, None]

    return encode


def _run_inference(session, sequences: tuple[list[int], ...]) -> np.ndarray:
    """Return one embedding per sequence of token ids."""
    lengths = np.array([len(ids) for ids in sequences])
    mask = np.arange(lengths.max()) < lengths[:, None]
    padded_ids = np.zeros(mask.shape, np.int64)
    padded_ids[mask] = np.concatenate(sequences)
    inputs = {
        "input_ids": padded_ids,
        "attention_mask": mask.astype(np.int64),
        "token_type_ids": np.zeros_like(padded_ids),
    }
    output = session.run(
        None, {spec.name: inputs[spec.name] for spec in session.get_inputs()}
    )[0]
    if output.ndim == 3:
        return (output * mask[:, :, None]).sum(axis=1) / lengths[:, None]
    return output
