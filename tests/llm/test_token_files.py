"""Test token file round trips and partial reads. Some tests deliberately corrupt the files."""

import io
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from linernotes.llm.common.seekable import SeekableReader, SeekableWriter
from linernotes.llm.plans import WORD_TOKENIZER
from linernotes.llm.token_files import fetch_tokens, read_tokens, write_tokens
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    reference_token_ids,
    named,
    pack_token_ids,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, create_df

CONTENT = random.Random(0).randbytes(1000)


def _make_seekable_file():
    file = io.BytesIO()
    writer = SeekableWriter(file, frame_bytes=100)
    writer.write(CONTENT[:30])
    writer.write(CONTENT[30:])
    writer.finish(b"index")
    return bytearray(file.getvalue())


def test_corrupt_frame_fails_only_overlapping_reads():
    data = _make_seekable_file()
    data[data.index(CONTENT[350:360])] ^= 1
    reader = SeekableReader(pa.BufferReader(data))
    assert reader.index() == b"index"
    for start, stop in [(0, 300), (99, 101), (400, 1000), (1000, 1000)]:
        assert reader.read(start, stop) == CONTENT[start:stop]
    with pytest.raises(zstandard.ZstdError):
        reader.read(299, 301)


def test_rejects_truncated_seek_table_and_checksum_mismatch():
    data = _make_seekable_file()
    with pytest.raises(ValueError, match="seek table"):
        SeekableReader(pa.BufferReader(data[:-1]))
    # Corrupt the last data frame's checksum, which precedes the index entry and the footer.
    data[-9 - 12 - 1] ^= 1
    with pytest.raises(ValueError, match="checksum"):
        SeekableReader(pa.BufferReader(data)).read(950, 960)


@pytest.fixture(scope="module")
def stored(spark, word_tokenizer, tmp_path_factory):
    """Write token files across several ranges and return the directory, manifest and expected rows."""
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randrange(1000)) for _ in range(200)] + [
        generate_text(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = make_document_rows(texts)
    rows += [
        max(rows, key=lambda row: len(row[1] or "")),
        (rows[0][0], "Other.", None, None, None),
    ]
    output_dir = tmp_path_factory.mktemp("tokens") / "a b%20é"
    docs_df = table(spark, "documents", rows)
    manifest = write_tokens(
        docs_df, str(output_dir), word_tokenizer, 1, 500, file_bytes=30_000
    )
    expected, start = [], 0
    for doc_id, text in sorted((row[0], row[1] or "") for row in named(rows)):
        ids = [*reference_token_ids(WORD_TOKENIZER, text), 1]
        expected.append((doc_id, start, len(ids), pack_token_ids(ids)))
        start += len(ids)
    return output_dir, manifest, expected


def test_documents_round_trip_in_id_order(spark, stored):
    output_dir, manifest, expected = stored
    assert len(manifest) > len({entry["name"][:6] for entry in manifest}) > 1
    assert_rows_equal(read_tokens(spark, str(output_dir)), expected)


def test_files_are_readable_by_standard_zstandard_decoder(stored):
    output_dir, manifest, expected = stored
    compressed = b"".join(
        (output_dir / entry["name"]).read_bytes() for entry in manifest
    )
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .readall()
    )
    assert pack_token_ids(np.frombuffer(content, "<u2")) == b"".join(
        row[3] for row in expected
    )


def test_fetches_documents_by_id(spark, stored):
    output_dir, _, expected = stored
    longest_doc_id = max(expected, key=lambda row: row[2])[0]
    doc_ids = [
        -20,
        -20,
        1,
        longest_doc_id,
        expected[-1][0],
        2,
        None,
        -(2**63),
        2**63 - 1,
    ]
    doc_ids_df = create_df(spark, [(doc_id,) for doc_id in doc_ids], "doc_id bigint")
    assert_rows_equal(
        fetch_tokens(doc_ids_df, str(output_dir)),
        [row for row in expected if row[0] in doc_ids],
    )


def test_empty_input_commits_empty_output_and_rejects_overwrite(
    spark, word_tokenizer, tmp_path
):
    docs_df = table(spark, "documents", [])
    assert write_tokens(docs_df, str(tmp_path), word_tokenizer, 1) == []
    assert_rows_equal(read_tokens(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(tmp_path), word_tokenizer, 1)
