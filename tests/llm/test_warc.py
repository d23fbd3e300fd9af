"""Round-trip tests for WARC archives, using synthetic pages and deliberately corrupted records."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from linernotes.llm.common.sorted_files import MANIFEST_FILENAME
from linernotes.llm.warc import resolve_revisits, parse_records, read_warc, write_warc
from tests.llm.made_up import EDGE_CASE_TEXTS, named, generate_text, table
from tests.support import assert_rows_equal

FILE_BYTES = 20_000


def _rows():
    rng = random.Random(0)
    bodies = [f"<p>{generate_text(rng, rng.randrange(1000))}</p>" for _ in range(200)]
    bodies += (
        ["é" * 500] * 100
        + ["x" * 999] * 2
        + [generate_text(rng, 20_000), *EDGE_CASE_TEXTS]
    )
    bodies.append("\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n")
    rng.shuffle(bodies)
    urls = [
        "https://example.org/a?b=1#c",
        None,
        "",
        "http://example.org/é b\r\nWARC-Type: x",
    ]
    rows = [(3 * n - 9, urls[n % 4], body) for n, body in enumerate(bodies)]
    return [*rows, rows[0], (rows[1][0], None, "é" * 500), (None, urls[0], "No id.")]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc")
    return archive_dir, write_warc(
        table(spark, "pages", _rows()), str(archive_dir), file_bytes=FILE_BYTES
    )


def test_pages_round_trip_and_large_duplicates_become_revisit_records(spark, archive):
    pages = [(row[0], (row[2] or "").encode()) for row in named(_rows())]
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(pages) if len(payload) >= 1000
    }
    expected = []
    for page_id, payload in pages:
        canonical_id = max_id_by_payload.get(payload, page_id)
        type_and_ref = (
            ("response", None) if canonical_id == page_id else ("revisit", canonical_id)
        )
        expected.append(
            (
                page_id,
                *type_and_ref,
                hashlib.sha1(payload).hexdigest(),
                len(payload),
                payload,
            )
        )
    records_df = resolve_revisits(read_warc(spark, str(archive[0])), F.col("payload"))
    assert_rows_equal(records_df.drop("url"), expected)


def test_files_are_sorted_rolled_by_size_and_match_manifest(archive):
    archive_dir, entries = archive
    assert {path.name for path in archive_dir.iterdir()} == {
        MANIFEST_FILENAME,
        *(e["name"] for e in entries),
    }
    assert len(entries) > len({entry["name"][:6] for entry in entries}) > 1
    records = []
    for entry, next_entry in zip(entries, [*entries[1:], {"name": ""}]):
        data = (archive_dir / entry["name"]).read_bytes()
        assert (len(data), hashlib.sha256(data).hexdigest()) == (
            entry["n_bytes"],
            entry["sha256"],
        )
        assert len(data) >= FILE_BYTES or entry["name"][:6] != next_entry["name"][:6]
        warcinfo, *page_records = (
            headers for headers, _ in parse_records(io.BytesIO(gzip.decompress(data)))
        )
        assert (warcinfo["WARC-Type"], len(page_records)) == (
            "warcinfo",
            entry["n_records"],
        )
        records += page_records
    assert [int(record["Page-ID"]) for record in records] == sorted(
        r[0] for r in named(_rows())
    )
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    assert {
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] == "revisit"
    } < response_ids


def test_output_is_independent_of_row_order_and_query_plan(
    spark, archive, tmp_path, large_scale
):
    pages_df = table(spark, "pages", _rows()[::-1]).repartition(3)
    write_warc(pages_df, str(tmp_path), file_bytes=FILE_BYTES)
    assert (tmp_path / MANIFEST_FILENAME).read_bytes() == (
        archive[0] / MANIFEST_FILENAME
    ).read_bytes()

    (tmp_path / "000000-00000-stray.warc.gz").write_bytes(b"left by a lost task")
    assert read_warc(spark, str(tmp_path)).count() == len(named(_rows()))
    (tmp_path / archive[1][0]["name"]).write_bytes(gzip.compress(b""))
    with pytest.raises(PythonException, match="manifest"):
        read_warc(spark, str(tmp_path)).count()


@pytest.mark.parametrize(
    "damage", [(b"<p>", b"<q>"), (b"<p>", b""), (b"WARC/1.1", b"WARC/0.0")]
)
def test_corrupt_record_raises_error(archive, damage):
    archive_dir, entries = archive
    content = gzip.decompress(
        b"".join((archive_dir / entry["name"]).read_bytes() for entry in entries)
    )
    with pytest.raises(ValueError):
        list(parse_records(io.BytesIO(content.replace(*damage, 1))))


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert write_warc(table(spark, "pages", []), str(tmp_path)) == []
    assert_rows_equal(
        resolve_revisits(read_warc(spark, str(tmp_path)), F.col("payload")), []
    )
