"""Read and write WARC 1.1 archives with one gzip member per record and deduplicated payloads.

Headers, record ids and digests are all derived from the page, so the output is byte-for-byte
reproducible. Two extension fields store the page id and, for a revisit, the original page's id.
"""

import base64
import gzip
import hashlib
import io
import string
import uuid
from collections.abc import Iterable, Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linernotes.llm.common import sorted_files
from linernotes.llm.common.batches import BATCH_BYTES, split_batches_by_bytes
from linernotes.llm.common.columns import text_or_empty
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup

# WARC format constants.
_VERSION = b"WARC/1.1\r\n"
_HEADER_TERMINATOR = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_WARCINFO_BLOCK = b"software: linernotes\r\nformat: WARC File Format 1.1\r\n"

_ROW_OVERHEAD_BYTES = 1024
_RECORD_SCHEMA = (
    "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, "
    "payload_bytes bigint, payload binary"
)


def write_warc(
    pages: DataFrame,
    output_dir: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
    file_bytes: int = sorted_files.TARGET_FILE_BYTES,
) -> list[dict]:
    """Write ``(page_id, url, html)`` rows to WARC files sorted by id, and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id gets a response record and the others get revisit records. Files roll over at ``file_bytes``
    compressed bytes, and records are never split. ``date`` is the crawl timestamp.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``urn:page:<id>``.
    Characters that are invalid in a header are percent-encoded. Rows sharing an id each get a
    record. Rows with a null id and extra columns are ignored. Empty input produces a manifest with
    no files.
    """
    html_pages = pages.select(
        F.col("page_id").cast("bigint").alias("id"), "url", text_or_empty("html")
    )
    html_pages = html_pages.where(F.col("id").isNotNull()).withColumn(
        "html_hash", F.xxhash64("html")
    )
    metadata_columns = {
        "n_bytes": F.octet_length("html"),
        "digest": F.unhex(F.sha2("html", 256)),
    }
    page_metadata = checkpoint(html_pages.withColumns(metadata_columns).drop("html"))

    # Union the revisit metadata with the pages so that the HTML is shuffled only once.
    revisits = _find_revisits(
        page_metadata.where(F.col("n_bytes") >= min_revisit_bytes)
    )
    combined = html_pages.unionByName(revisits, allowMissingColumns=True)
    page_window = Window.partitionBy("id", "range", "html_hash")
    records = (
        sorted_files.partition_by_range(
            combined, sorted_files.compute_range_bounds(page_metadata)
        )
        .withColumn("original", F.max("original").over(page_window))
        .where(F.col("html").isNotNull())
        .sortWithinPartitions("id", "range", "html_hash", "url")
        .select("id", "url", "original", F.col("html").cast("binary").alias("payload"))
    )
    return sorted_files.write_files(
        records,
        output_dir,
        ".warc.gz",
        _iter_pages,
        lambda file: _WarcWriter(file, date),
        file_bytes,
    )


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the archived records, validating their lengths and digests.

    Columns: ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_digest`` (hex SHA-1),
    ``payload_bytes`` and ``payload`` (null for a revisit).
    """
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_archive(entry: dict) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        with pa.CompressedInputStream(
            sorted_files.open_file(entry["uri"]), "gzip"
        ) as stream:
            for headers, block in parse_records(io.BufferedReader(stream, 1 << 18)):
                if headers["WARC-Type"] != "warcinfo":
                    rows.append(_record_to_row(headers, block))
                    n_bytes += len(block) + _ROW_OVERHEAD_BYTES
                if n_bytes >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return sorted_files.map_files(spark, input_dir, read_archive, _RECORD_SCHEMA)


def resolve_revisits(records: DataFrame, value: Column) -> DataFrame:
    """Replace ``payload`` with a ``value`` column, filling each revisit from its original response.

    ``value`` is an expression over ``payload``. For example, casting to string restores the HTML.
    """
    evaluated = checkpoint(records.withColumn("value", value).drop("payload"))
    responses = evaluated.where(F.isnull("refers_to"))
    revisits = evaluated.where(F.isnotnull("refers_to"))
    join_keys = ["refers_to", "payload_digest"]
    response_values = responses.select(
        F.col("page_id").alias("refers_to"), "payload_digest", "value"
    )
    referenced_values = response_values.join(
        revisits.select(join_keys).distinct(), join_keys
    ).dropDuplicates(join_keys)
    resolved_revisits = Lookup.of(referenced_values).join_onto(
        revisits.drop("value"), join_keys, "left"
    )
    return responses.unionByName(resolved_revisits)


def _find_revisits(page_metadata: DataFrame) -> DataFrame:
    """Return the pages with duplicate payloads, each with the id and URL of its ``original``."""
    digest_groups = page_metadata.groupBy("digest").agg(
        F.max(F.struct("id", "url")).alias("original"), F.min("id").alias("least")
    )
    originals_lookup = Lookup.of(
        digest_groups.where(F.col("least") < F.col("original.id")).drop("least")
    )
    duplicates = originals_lookup.join_onto(page_metadata.drop("url"), ["digest"])
    return duplicates.where(F.col("id") < F.col("original.id")).select(
        "id", "html_hash", "original"
    )


def _iter_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, dict]]:
    for batch in split_batches_by_bytes(batches, "payload"):
        for page in batch.to_pylist():
            yield page["id"], page


class _WarcWriter:
    def __init__(self, file: sorted_files.StagedFile, date: str):
        self._file, self._date = file, date

    def add(self, page_id: int, page: dict) -> int:
        payload = page["payload"]
        original = page["original"]
        digest = _sha1_digest(payload)
        record_id = _record_id(page, digest)
        if not self._file.n_bytes:
            warcinfo_fields = {"Content-Type": "application/warc-fields"}
            self._write(
                "warcinfo",
                _record_id(page, f"{digest} info"),
                warcinfo_fields,
                _WARCINFO_BLOCK,
            )
        http_header = _HTTP_HEADER_TEMPLATE % len(payload) + _HEADER_TERMINATOR
        fields = {
            "WARC-Target-URI": _target_uri(page),
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http; msgtype=response",
            "Page-ID": page_id,
        }
        if original is None:
            self._write("response", record_id, fields, http_header + payload)
        else:
            fields["WARC-Profile"] = _REVISIT_PROFILE
            fields["WARC-Refers-To"] = _record_id(original, digest)
            fields["WARC-Refers-To-Target-URI"] = _target_uri(original)
            fields["WARC-Refers-To-Date"] = self._date
            fields["Refers-To-Page-ID"] = original["id"]
            self._write("revisit", record_id, fields, http_header)
        return len(payload)

    def finish(self) -> None:
        """Do nothing, since WARC files have no footer."""

    def _write(
        self, record_type: str, record_id: str, fields: dict, block: bytes
    ) -> None:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": self._date,
            **fields,
            "WARC-Block-Digest": _sha1_digest(block),
            "Content-Length": len(block),
        }
        header_text = "\r\n".join(f"{name}: {value}" for name, value in headers.items())
        record = b"".join(
            [
                _VERSION,
                header_text.encode(),
                _HEADER_TERMINATOR,
                block,
                _HEADER_TERMINATOR,
            ]
        )
        self._file.write(gzip.compress(record, compresslevel=6, mtime=0))


def _sha1_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def _target_uri(page: dict) -> str:
    return quote(page["url"] or f"urn:page:{page['id']}", safe=string.punctuation)


def _record_id(page: dict, content_key: str) -> str:
    name = f"{_target_uri(page)} {page['id']} {content_key}"
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(headers, block)`` for each record of an uncompressed archive; raise if corrupt."""
    while version := stream.readline():
        if version != _VERSION:
            raise ValueError("A record does not begin with WARC/1.1.")
        headers = {}
        while line := stream.readline().decode().rstrip("\r\n"):
            name, _, value = line.partition(":")
            headers[name] = value.strip()
        block = stream.read(int(headers.get("Content-Length", 0)))
        if stream.read(len(_HEADER_TERMINATOR)) != _HEADER_TERMINATOR:
            raise ValueError("A record does not end where its length says.")
        if _sha1_digest(block) != headers["WARC-Block-Digest"]:
            raise ValueError(
                f"The block of {headers['WARC-Record-ID']} does not match its digest."
            )
        yield headers, block


def _record_to_row(headers: dict[str, str], block: bytes) -> dict:
    http_header, _, payload = block.partition(_HEADER_TERMINATOR)
    digest = headers["WARC-Payload-Digest"]
    is_revisit = headers["WARC-Type"] == "revisit"
    if not is_revisit and _sha1_digest(payload) != digest:
        raise ValueError(
            f"The payload of {headers['WARC-Record-ID']} does not match its digest."
        )
    return {
        "page_id": int(headers["Page-ID"]),
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers["Refers-To-Page-ID"]) if is_revisit else None,
        "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
        "payload_bytes": int(http_header.rpartition(b"Content-Length: ")[2]),
        "payload": None if is_revisit else payload,
    }
