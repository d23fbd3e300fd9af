"""Distributed writes and reads of id-sorted record files, committed atomically by a manifest.

A task writes each file to a temporary path, then renames it using its partition id, file index and
checksum. The manifest is committed last in the same way and is the only source of truth for
readers. Leftovers from retried or killed tasks are therefore never read, and the same rows always
produce byte-identical output.
"""

import hashlib
import json
import math
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from typing import Any, Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.folders import exists, full_uri
from linernotes.llm.common.columns import long_array_literal, deterministic_uniform

MANIFEST_FILENAME = "manifest.jsonl"
TARGET_FILE_BYTES = 1_000_000_000

# The range count is sqrt(total bytes / unit): 63 x 16 MB for 1 GB, 20,000 x 5 GB for 100 TB.
_RANGE_UNIT_BYTES = 250_000
_SAMPLES_PER_RANGE = 16
_RECORD_OVERHEAD_BYTES = 64

_MANIFEST_ENTRY_SCHEMA = (
    "name string, n_bytes bigint, sha256 string, first_id bigint, last_id bigint, "
    "n_records bigint, content_size bigint"
)


class StagedFile:
    """A temporary output file that is deleted on exit unless it has been committed."""

    def __init__(self, folder_uri: str):
        self._files, self._folder = _resolve_filesystem(folder_uri)
        self._files.create_dir(self._folder)
        self._path = f"{self._folder}/_staged-{uuid.uuid4().hex}"
        self._stream = self._files.open_output_stream(self._path, buffer_size=1 << 20)
        self.digest = hashlib.sha256()
        self.n_bytes = 0

    def write(self, data: bytes) -> None:
        """Append to the file."""
        self._stream.write(data)
        self.digest.update(data)
        self.n_bytes += len(data)

    def commit(self, name: str) -> None:
        """Rename the file to its final name, unless a file with that name already exists."""
        self._stream.close()
        if not self._files.get_file_info(f"{self._folder}/{name}").is_file:
            self._files.move(self._path, f"{self._folder}/{name}")

    def __enter__(self) -> "StagedFile":
        return self

    def __exit__(self, *_) -> None:
        self._stream.close()
        if self._files.get_file_info(self._path).is_file:
            self._files.delete_file(self._path)


class RecordWriter(Protocol):
    """Serializes records to a single file."""

    def add(self, record_id: int, record: Any) -> int:
        """Write a record and return its content size in format-specific units."""

    def finish(self) -> None:
        """Write any trailing data, such as a footer."""


def compute_range_bounds(sizes: DataFrame) -> list[int]:
    """Return ids that split a materialized ``(id, n_bytes)`` table into similarly sized ranges.

    Rows are sampled by id hash, with probability proportional to their size. Unlike Spark's range
    partitioning, the bounds are therefore deterministic across runs and input partitionings.
    """
    weight = F.col("n_bytes") + _RECORD_OVERHEAD_BYTES
    total_bytes = sizes.agg(F.sum(weight)).first()[0] or 1
    n_samples = _SAMPLES_PER_RANGE * math.sqrt(total_bytes / _RANGE_UNIT_BYTES)
    sampled_ids = (
        sizes.filter(deterministic_uniform("id") < weight * (n_samples / total_bytes))
        .select("id")
        .distinct()
    )
    return sorted(row.id for row in sampled_ids.collect())[
        _SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE
    ]


def range_partition_id(record_id: Column, bounds: Sequence[int]) -> Column:
    """Return the number of ascending ``bounds`` that are <= ``record_id``, using binary search."""
    steps = long_array_literal(
        1 << bit for bit in reversed(range(len(bounds).bit_length()))
    )

    def advance(count: Column, step: Column) -> Column:
        candidate = (count + step).cast("int")
        return F.when(
            F.get(long_array_literal(bounds), candidate - 1) <= record_id, candidate
        ).otherwise(count)

    return F.aggregate(steps, F.lit(0), advance)


def partition_by_range(df: DataFrame, bounds: Sequence[int]) -> DataFrame:
    """Range-partition by ``id``, adding a ``range`` column that equals the partition id."""
    ranged_df = df.withColumn("range", range_partition_id(F.col("id"), bounds))
    return ranged_df.repartitionById(len(bounds) + 1, "range")


def write_files(
    sorted_df: DataFrame,
    folder: str,
    suffix: str,
    to_records: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple[int, Any]]],
    writer_factory: Callable[[StagedFile], RecordWriter],
    file_bytes: int,
) -> list[dict]:
    """Write sorted partitions to files, rolling over at ``file_bytes``, then commit the manifest.

    Returns the manifest entries. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = sorted_df.sparkSession
    if exists(spark, f"{folder}/{MANIFEST_FILENAME}"):
        raise FileExistsError(f"{folder} already holds committed files.")
    uri = full_uri(spark, folder)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = to_records(batches)
        for file_index, first_record in enumerate(records):
            with StagedFile(uri) as file:
                entry = _write_file(
                    file,
                    writer_factory(file),
                    chain([first_record], records),
                    file_bytes,
                )
                prefix = f"{TaskContext.get().partitionId():06d}-{file_index:05d}"
                name = f"{prefix}-{entry['sha256'][:16]}{suffix}"
                file.commit(name)
            yield pa.RecordBatch.from_pylist([{"name": name} | entry])

    entry_rows = sorted_df.mapInArrow(write_partition, _MANIFEST_ENTRY_SCHEMA).collect()
    entries = [row.asDict() for row in sorted(entry_rows)]
    with StagedFile(uri) as manifest:
        for entry in entries:
            manifest.write(json.dumps(entry).encode() + b"\n")
        manifest.commit(MANIFEST_FILENAME)
    return entries


def _write_file(
    file: StagedFile, writer: RecordWriter, records: Iterator, file_bytes: int
) -> dict:
    """Write records until the file is full or the input is exhausted, and return its metadata."""
    content_size = 0
    for n_records, (record_id, record) in enumerate(records, 1):
        if n_records == 1:
            first_id = record_id
        content_size += writer.add(record_id, record)
        if file.n_bytes >= file_bytes:
            break
    writer.finish()
    return {
        "n_bytes": file.n_bytes,
        "sha256": file.digest.hexdigest(),
        "first_id": first_id,
        "last_id": record_id,
        "n_records": n_records,
        "content_size": content_size,
    }


def read_manifest(spark: SparkSession, folder: str) -> list[dict]:
    """Return the manifest entries in order, adding ``uri`` and the ``content_before`` offset."""
    uri = full_uri(spark, folder)
    with open_file(f"{uri}/{MANIFEST_FILENAME}") as manifest:
        entries = [json.loads(line) for line in manifest.read().splitlines()]
    content_before = 0
    for entry in entries:
        entry.update(uri=f"{uri}/{entry['name']}", content_before=content_before)
        content_before += entry["content_size"]
    return entries


def map_files(
    spark: SparkSession,
    folder: str,
    read_file: Callable[[dict], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Read one committed file per task, failing if its record count differs from the manifest."""
    entries = read_manifest(spark, folder)
    broadcast_entries = spark.sparkContext.broadcast(entries)

    def read_and_validate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for file_index in chain.from_iterable(
            batch["id"].to_pylist() for batch in batches
        ):
            entry = broadcast_entries.value[file_index]
            n_records = 0
            for records in read_file(entry):
                n_records += records.num_rows
                yield records
            if n_records != entry["n_records"]:
                raise ValueError(
                    f"{entry['name']} does not hold the records of the manifest."
                )

    file_indices = spark.range(0, len(entries), numPartitions=max(len(entries), 1))
    return file_indices.mapInArrow(read_and_validate, schema)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads on any filesystem that Arrow supports."""
    filesystem, path = _resolve_filesystem(uri)
    return filesystem.open_input_file(path)


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^s3a://", "s3://", uri))
