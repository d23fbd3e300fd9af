"""Compressed storage for a tokenized corpus, with random access to individual documents.

Each file is a single stream of little-endian token ids in the Zstandard seekable format. Its index
holds 64-bit integers: the bytes per token id, followed by each document's id and token count.
"""

from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.llm.common import sorted_files
from linernotes.llm.common.batches import (
    split_batches_by_bytes,
    sizes_to_offsets,
    iter_slices_by_size,
    to_binary_array,
)
from linernotes.llm.common.columns import text_or_empty
from linernotes.llm.common.seekable import SeekableReader, SeekableWriter
from linernotes.llm.common.tokens import SharedTokenizer, token_id_dtype
from linernotes.scaling.materialize import checkpoint

_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_BATCH_TOKENS = 1 << 19


class _TokenWriter:
    def __init__(
        self, file: sorted_files.StagedFile, bytes_per_token: int, frame_tokens: int
    ):
        self._frames = SeekableWriter(file, bytes_per_token * frame_tokens)
        self._index = array("q", [bytes_per_token])

    def add(self, doc_id: int, token_ids: np.ndarray) -> int:
        self._frames.write(token_ids.tobytes())
        self._index.extend((doc_id, len(token_ids)))
        return len(token_ids)

    def finish(self) -> None:
        self._frames.finish(np.asarray(self._index, "<i8").tobytes())


def write_tokens(
    docs: DataFrame,
    output_dir: str,
    tokenizer: SharedTokenizer,
    end_id: int,
    frame_tokens: int = 32_768,
    file_bytes: int = sorted_files.TARGET_FILE_BYTES,
) -> list[dict]:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each and write them sorted by id.

    Returns the manifest. Null or empty text is written as just ``end_id``. A long document can span
    frames but never files. Rows sharing an id are all written, sorted by text. Rows with a null id
    and extra columns are ignored. Empty input produces a manifest with no files.
    """
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"), text_or_empty("text")
    )
    texts = texts.filter(F.col("id").isNotNull())
    sizes = checkpoint(texts.select("id", F.octet_length("text").alias("n_bytes")))
    partitioned = sorted_files.partition_by_range(
        texts, sorted_files.compute_range_bounds(sizes)
    )
    bytes_per_token = token_id_dtype(tokenizer.n_ids).itemsize

    def tokenize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in split_batches_by_bytes(batches, "text"):
            token_ids, offsets = tokenizer.encoder().encode(batch["text"], end_id)
            yield from zip(batch["id"].to_pylist(), np.split(token_ids, offsets[1:-1]))

    return sorted_files.write_files(
        partitioned.sortWithinPartitions("id", "text"),
        output_dir,
        ".tokens.zst",
        tokenize_batches,
        lambda file: _TokenWriter(file, bytes_per_token, frame_tokens),
        file_bytes,
    )


def read_tokens(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read all stored documents as ``(doc_id, start, n_tokens, ids)``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian 32-bit
    integers. A corrupt or truncated file raises an error.
    """
    return sorted_files.map_files(spark, input_dir, _read_file, _DOCUMENT_SCHEMA)


def fetch_tokens(wanted: DataFrame, input_dir: str) -> DataFrame:
    """Look up each distinct ``doc_id`` in ``wanted``, reading only the frames that contain it.

    The output schema matches ``read_tokens``. Null and unknown ids produce no rows.
    """
    spark = wanted.sparkSession
    manifest = sorted_files.read_manifest(spark, input_dir)
    broadcast_manifest = spark.sparkContext.broadcast(manifest)
    doc_id = F.col("doc_id")
    # Rows sharing an id may straddle a file boundary.
    end_file = sorted_files.range_partition_id(
        doc_id, [entry["first_id"] for entry in manifest]
    )
    start_file = sorted_files.range_partition_id(
        F.try_subtract(doc_id, F.lit(1)), [entry["last_id"] for entry in manifest]
    )
    files = F.when(start_file < end_file, F.sequence(start_file, end_file - 1))
    requests = (
        wanted.select(doc_id.cast("bigint"))
        .distinct()
        .withColumn("file", F.explode(files))
    )

    def fetch_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            file_indices = batch["file"].to_numpy()
            doc_ids = batch["doc_id"].to_numpy()
            for file_index in np.unique(file_indices):
                yield from _read_file(
                    broadcast_manifest.value[file_index],
                    doc_ids[file_indices == file_index],
                )

    requests_by_file = requests.repartition("file").sortWithinPartitions(
        "file", "doc_id"
    )
    return requests_by_file.mapInArrow(fetch_partition, _DOCUMENT_SCHEMA)


def _read_file(
    entry: dict, wanted: np.ndarray | None = None
) -> Iterator[pa.RecordBatch]:
    with sorted_files.open_file(entry["uri"]) as file:
        reader = SeekableReader(file)
        index = np.frombuffer(reader.index(), "<i8")
        bytes_per_token = index[0]
        doc_ids = index[1::2]
        sizes = index[2::2]
        token_offsets = sizes_to_offsets(sizes)
        byte_offsets = token_offsets * bytes_per_token
        rows = (
            np.arange(len(sizes))
            if wanted is None
            else np.flatnonzero(np.isin(doc_ids, wanted))
        )
        for span in iter_slices_by_size(sizes[rows], _BATCH_TOKENS):
            batch_rows = rows[span]
            content = b"".join(
                map(reader.read, byte_offsets[batch_rows], byte_offsets[batch_rows + 1])
            )
            token_ids = np.frombuffer(content, f"<u{bytes_per_token}").astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[batch_rows],
                    "start": entry["content_before"] + token_offsets[batch_rows],
                    "n_tokens": sizes[batch_rows],
                    "ids": to_binary_array(
                        token_ids, sizes_to_offsets(sizes[batch_rows])
                    ),
                }
            )
