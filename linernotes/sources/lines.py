"""Read text files as DataFrames with one row per line.

A path can be a text file, a directory or a glob pattern. A path ending in ``.parquet`` is read as a
line table instead: files already ingested as rows of ``file_name``, ``line_no`` and ``line_text``.
In both cases, large files are read in parallel splits. Lines end with LF or CRLF; a lone CR is
treated as data.
"""

import codecs
import io
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.folders import absolute_path
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup
from linernotes.sources.tables import LINE_SCHEMA

_SCHEME_AND_HOST_PATTERN = r"^[^:/]+:(//[^/]*)?"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# Extensions of compressed files that Spark can read but Arrow cannot.
_HADOOP_ONLY_CODECS = (".deflate", ".gzip", ".lz4", ".lzo", ".snappy", ".zstd")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as ``file_name`` and ``line_text``."""
    return _scan(spark, path).select("file_name", "line_text")


def read_lines_with_headers(
    spark: SparkSession, path: str, numbered: bool = False
) -> DataFrame:
    """Read lines as ``file_name``, ``line_text`` and ``header``, plus ``line_no`` if ``numbered``.

    ``header`` is an array of the tab-separated fields in the first line of the source file.
    """
    lines = _scan(spark, path)
    if not _is_line_table(path):
        if not numbered:
            headers = _read_file_headers(spark, path)
            if headers is None:
                return with_headers(lines)
            return headers.join_onto(lines.drop("split_start"), ["file_name"], "left")
        lines = _with_line_numbers(lines)
    headers = lines.filter(F.col("line_no") == 1).select(
        "file_name", _parse_header("line_text")
    )
    return Lookup.of_stored(headers).join_onto(lines, ["file_name"], "left")


def stream_lines(
    spark: SparkSession, input_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from new files in a directory. Micro-batches can be passed to ``with_headers``."""
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, **_TEXT_OPTIONS
    )
    return _with_source_metadata(reader.text(input_dir), input_dir)


def with_headers(lines: DataFrame) -> DataFrame:
    """Add ``header`` to lines that come directly from a text file scan. Scans the input twice."""
    first_splits = lines.filter(F.col("split_start") == 0).withColumn(
        "seq", _line_order_id()
    )
    headers = first_splits.groupBy("file_name").agg(
        _parse_header(F.min_by("line_text", "seq"))
    )
    return Lookup.of(headers).join_onto(
        lines.drop("split_start"), ["file_name"], "left"
    )


def _read_file_headers(spark: SparkSession, path: str) -> Lookup | None:
    """Read each file's first line on the executors as ``header``. Return None if Arrow cannot."""

    def read_first_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = pa.array(
                map(_read_first_line, batch["uri"].to_pylist()), pa.binary()
            )
            yield batch.drop_columns("uri").append_column("line", lines)

    listing = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    files = listing.select(
        _file_name(spark, path), F.col("_metadata.file_path").alias("uri")
    )
    coalesced = files.coalesce(spark.sparkContext.defaultParallelism)
    first_lines = coalesced.mapInArrow(
        read_first_lines, "file_name string, line binary"
    )
    headers = Lookup.of(
        first_lines.select("file_name", _parse_header(F.col("line").cast("string")))
    )
    return headers if headers.rows.filter(F.isnull("header")).isEmpty() else None


def _read_first_line(uri: str) -> bytes | None:
    """Return a file's first line, or None if Arrow cannot read its file system or codec."""
    if uri.endswith(_HADOOP_ONLY_CODECS):
        return None
    try:
        filesystem, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        with io.BufferedReader(filesystem.open_input_stream(path)) as stream:
            line = stream.readline()
    except (OSError, pa.ArrowException):
        return None
    return line.removeprefix(codecs.BOM_UTF8).removesuffix(b"\n").removesuffix(b"\r")


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` using cumulative line counts per file split, without shuffling the text."""
    split_keys = ["file_name", "split_start"]
    # Checkpoint because a second scan may split the files differently if the executor count changes.
    ordered = checkpoint(lines.withColumn("seq", _line_order_id()))
    split_stats = ordered.groupBy(*split_keys).agg(
        F.max("seq").alias("last_seq"), F.count("*").alias("n")
    )
    last_line_no = F.sum("n").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    offsets = split_stats.select(
        *split_keys, (last_line_no - F.col("last_seq")).alias("shift")
    )
    line_no = (F.col("seq") + F.col("shift")).alias("line_no")
    return (
        Lookup.of(offsets)
        .join_onto(ordered, split_keys)
        .select("file_name", line_no, "line_text")
    )


def _line_order_id() -> Column:
    """Return an ID that increases by one for each consecutive line within a file split."""
    return F.monotonically_increasing_id()


def _parse_header(first_line: Column | str) -> Column:
    return F.split(first_line, "\t").alias("header")


def _is_line_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _scan(spark: SparkSession, path: str) -> DataFrame:
    if _is_line_table(path):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return _with_source_metadata(spark.read.options(**_TEXT_OPTIONS).text(path), path)


def _with_source_metadata(text_df: DataFrame, path: str) -> DataFrame:
    line = F.col("value")
    without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        _file_name(text_df.sparkSession, path),
        F.col("_metadata.file_block_start").alias("split_start"),
        without_cr.alias("line_text"),
    )


def _file_name(spark: SparkSession, path: str) -> Column:
    """Return each row's source file path, relative to ``path`` if it is a directory, else absolute."""
    dir_prefix = absolute_path(spark, path).rstrip("/") + "/"
    encoded = F.regexp_replace("_metadata.file_path", _SCHEME_AND_HOST_PATTERN, "")
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, f"^{re.escape(dir_prefix)}", "").alias("file_name")
