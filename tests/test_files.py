"""Tests for reading and writing text files on disk. The malformed lines are synthetic."""

import gzip
import itertools
import zlib

import pytest
from pyspark.errors import AnalysisException

from linernotes.jobs.stages import curate_files
from linernotes.operators.activity import ActivityThresholds
from linernotes.operators.audits import audit_quoting
from linernotes.plans import inputs_sql as sql
from linernotes.plans.storage import audit_raw_quoting
from linernotes.schema import REVIEW_SCHEMA
from linernotes.sources.curated_tsv import read_curated_reviews, write_curated_reviews
from linernotes.sources.escaped_tsv import read_escaped_reviews, write_escaped_reviews
from linernotes.sources.lines import read_lines_with_headers
from linernotes.sources.raw_tsv import read_raw_reviews
from linernotes.sources.tables import table_path
from tests.awkward import EDGE_CASE_BODIES
from tests.support import (
    assert_rows_equal,
    configured,
    create_df,
    measured,
    physical_plan,
    run_sql,
    to_tuples,
)

HEADER = "customer_id\treview_id\tproduct_id\tstar_rating\treview_body"


def test_each_raw_file_is_parsed_with_its_own_header(spark, tmp_path):
    lines = [HEADER, '1\tR1\t0123\t 4 \t"Open. Quote.', " \t"]
    lines += [HEADER, "guest\tNone\tP\t5.0\t", "+2"]
    (tmp_path / "a.tsv").write_text("\r\n".join(lines))
    reordered = "review_body\tmarket\tcustomer_id\nBack\\slash\tUS\t99999999999999999999\tsurplus\n"
    (tmp_path / "b.tsv.gz").write_bytes(gzip.compress(reordered.encode()))
    (tmp_path / "empty.tsv").touch()
    assert_rows_equal(
        read_raw_reviews(spark, str(tmp_path)),
        [
            (1, "R1", "0123", 4, '"Open. Quote.'),
            (None, "None", "P", None, None),
            (2, None, None, None, None),
            (None, None, None, None, "Back\\slash"),
        ],
    )


def test_lines_are_numbered_across_file_splits(spark, tmp_path, either_scale):
    names = ["plain.tsv", "x y+%20é.tsv", "nested/plain.tsv"]
    lines_by_file = {
        name: [f"{name}\t{n}{'.' * (n % 7)}" for n in range(1, 200)] for name in names
    }
    (tmp_path / "nested").mkdir()
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\n".join(lines), encoding="utf-8")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        numbered_df = read_lines_with_headers(spark, tmp_path.as_uri(), numbered=True)
        unnumbered_df = read_lines_with_headers(spark, tmp_path.as_uri())
    expected = [
        (name, line_no, line, lines[0].split("\t"))
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    # Change the split boundaries between passes, as can happen when a cluster is resized.
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "1100"}):
        assert_rows_equal(numbered_df, expected)
        assert_rows_equal(unnumbered_df, [(name, *rest) for name, _, *rest in expected])


def test_multi_split_file_is_scanned_once(spark, tmp_path):
    lines = [HEADER, *(f"{n}\tR{n}\tP\t5\tOne. Two." for n in range(5000))]
    (tmp_path / "a.tsv").write_text("\n".join(lines), encoding="utf-8-sig")
    small_split_conf = {"spark.sql.files.maxPartitionBytes": "9000"}
    with configured(spark, small_split_conf), measured(spark) as metrics:
        reviews = read_raw_reviews(spark, str(tmp_path)).collect()
    assert sorted(row.customer_id for row in reviews) == list(range(5000))
    assert 5000 < metrics["records_read"] < 5050


def test_reads_header_from_file_only_spark_can_decompress(spark, tmp_path):
    (tmp_path / "a.deflate").write_bytes(zlib.compress(b"review_id\nR1\n"))
    assert_rows_equal(
        read_raw_reviews(spark, str(tmp_path)), [(None, "R1", None, None, None)]
    )


def test_read_and_curation_preserve_bare_carriage_return(spark, tmp_path):
    rows = [
        (1, "R1", "P", 5, "One\rline. Two."),
        (1, "R2", "P", 5, "One. Ends in it.\r"),
    ]
    lines = [HEADER, *("\t".join(map(str, row)) for row in rows)]
    (tmp_path / "raw.tsv").write_bytes(
        "".join(f"{line}\r\n" for line in lines).encode()
    )
    raw_path = str(tmp_path / "raw.tsv")
    curated_path = str(tmp_path / "curated")
    assert_rows_equal(read_raw_reviews(spark, raw_path), rows)
    curate_files(spark, raw_path, curated_path, ActivityThresholds())
    assert_rows_equal(read_curated_reviews(spark, curated_path), rows)


def _reference_parse_quoted_line(line):
    """Parse a line character by character and return its quoting status and fields."""
    fields, status, position = [], None, 0
    while position <= len(line):
        if line[position : position + 1] != '"':
            fields.append(line[position:].partition("\t")[0])
            position += len(fields[-1]) + 1
            continue
        field, position = "", position + 1
        while position < len(line) and line[position] != '"':
            position += line[position : position + 2] in ('\\"', "\\\\")
            field = field + line[position]
            position = position + 1
        if line[position + 1 : position + 2] not in ("", "\t"):
            return "stray_quote", []
        fields.append(field)
        status = "unclosed" if position == len(line) else "well_formed"
        position += 2
    return status, fields


def test_quoting_audit_matches_reference_parser_on_all_short_lines(spark, tmp_path):
    lines = [
        "".join(parts)
        for n in range(7)
        for parts in itertools.product('"\\\ta', repeat=n)
    ]
    lines += ['"\x85\\\u2028"\t"a"\x85', '"' + "long \\\\ " * 20_000 + '"']
    header = '"review_id"\t"not\tused"\treview_body'
    (tmp_path / "a.tsv").write_text(
        "\n".join([header, *lines, header]), encoding="utf-8"
    )
    expected = []
    for line_no, line in enumerate(lines, start=2):
        status, fields = _reference_parse_quoted_line(line)
        review_id, _, body = (field or None for field in [*fields, "", "", ""][:3])
        if status:
            expected.append(
                ("a.tsv", line_no, status, None, review_id, None, None, body)
            )
    assert_rows_equal(
        audit_quoting(read_lines_with_headers(spark, str(tmp_path), numbered=True)),
        expected,
    )


def test_quoting_audit_matches_reference_parser_on_line_tables(spark, any_dir):
    query = f"""
        SELECT file_name, line_no, line_text
        FROM review_lines SEMI JOIN {sql.RAW_LINES} USING (file_name, line_no)"""
    lines = to_tuples(run_sql(any_dir, query))
    statuses = [
        (*line_key, _reference_parse_quoted_line(line)[0]) for *line_key, line in lines
    ]
    audit_df = audit_raw_quoting(spark, any_dir).select(
        "file_name", "line_no", "status"
    )
    assert_rows_equal(audit_df, [row for row in statuses if row[2]])


def test_product_filter_is_applied_before_parsing_curated_lines(spark, sample_dir):
    reviews_df = read_curated_reviews(
        spark, table_path(sample_dir, "curated_lines"), "PX1"
    )
    assert "Contains(line_text" in physical_plan(reviews_df).partition("Generate")[2]


def test_curated_columns_are_read_by_position(spark, tmp_path):
    (tmp_path / "part").write_text(
        "1\tR1\t007\tNone\tCut\tshort\n\n\t\nNone\tNone\tP\t5.0\n"
    )
    expected = [(1, "R1", "007", None, "Cut"), (None, None, "P", None, None)]
    assert_rows_equal(read_curated_reviews(spark, str(tmp_path / "part")), expected)


def test_curated_lines_always_have_five_fields(spark, tmp_path):
    reviews_df = create_df(
        spark, [(1, None, "P", None, "A.\tB.\r\nC.")] * 3, REVIEW_SCHEMA
    )
    write_curated_reviews(
        reviews_df.repartition(3), str(tmp_path / "out"), single_file=True
    )
    (part_file,) = (tmp_path / "out").glob("part-*")
    assert part_file.read_text() == "1\tNone\tP\tNone\tA. B.  C.\n" * 3


@pytest.mark.parametrize("write", [write_curated_reviews, write_escaped_reviews])
def test_writers_do_not_overwrite_existing_directory(spark, tmp_path, write):
    (tmp_path / "keep").touch()
    with pytest.raises(AnalysisException):
        write(create_df(spark, [], REVIEW_SCHEMA), str(tmp_path))
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_escaped_export_round_trips_across_file_splits(spark, tmp_path):
    rows = [(-(2**63), text, text, None, text) for text in EDGE_CASE_BODIES] * 2 + [
        (None,) * 5
    ]
    write_escaped_reviews(create_df(spark, rows, REVIEW_SCHEMA), str(tmp_path / "out"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert_rows_equal(read_escaped_reviews(spark, str(tmp_path / "out")), rows)
