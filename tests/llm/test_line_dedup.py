"""Test line deduplication against a plain-Python reference that counts lines."""

import random
from collections import defaultdict

from linernotes.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    named,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, physical_plan


def _rows():
    rng = random.Random(0)
    shared_lines = [
        "Menu",
        " MENU\t\r",
        "menu ",
        "École",
        "éCOLE",
        "ÉCOLE ",
        "x",
        "",
        " ",
    ]
    texts = [
        "\n".join(
            rng.choice([*shared_lines, generate_text(rng, 5)])
            for _ in range(rng.randint(1, 6))
        )
        for _ in range(60)
    ]
    texts += (
        ["in ten"] * 10
        + ["in nine\nin nine"] * 9
        + ["own line\n" * 300 + "Menu", *EDGE_CASE_TEXTS]
    )
    rows = make_document_rows(texts)
    below_threshold_row = next(row for row in rows if row[1] == "in nine\nin nine")
    return [
        *rows,
        below_threshold_row,
        (below_threshold_row[0], "in nine\nMenu\nanother text", None, None, None),
    ]


def _reference_line_dedup(rows, min_documents, min_chars, keep_first):
    doc_lines = [(row[0], (row[1] or "").split("\n")) for row in named(rows)]
    occurrences = defaultdict(list)
    for doc_id, lines in doc_lines:
        for position, line in enumerate(lines):
            occurrences[line.encode().strip().lower().decode()].append(
                (doc_id, position)
            )

    def should_keep(doc_id, position, line):
        key = line.encode().strip().lower().decode()
        is_short_or_rare = (
            len(key) < min_chars
            or len({doc for doc, _ in occurrences[key]}) < min_documents
        )
        return is_short_or_rare or (
            keep_first and min(occurrences[key]) == (doc_id, position)
        )

    for doc_id, lines in doc_lines:
        kept_lines = [
            line
            for position, line in enumerate(lines)
            if should_keep(doc_id, position, line)
        ]
        yield doc_id, "\n".join(kept_lines), "clash", len(lines), len(lines) - len(
            kept_lines
        )


def _run_line_dedup(docs_df, *dedup_args):
    deduped_df = apply_bitmaps(docs_df, build_keep_bitmaps(docs_df, *dedup_args))
    return deduped_df.select(
        "doc.doc_id", "doc.text", "doc.lines", "n_lines", "n_dropped"
    )


def test_removes_frequent_lines_from_all_documents(spark):
    deduped_df = _run_line_dedup(table(spark, "documents", _rows()))
    plan = physical_plan(deduped_df)
    assert plan.count("rangepartitioning") == 1 and "hashpartitioning(high" not in plan
    assert "Python" not in plan and "Arrow" not in plan
    assert_rows_equal(deduped_df, _reference_line_dedup(_rows(), 10, 1, False))


def test_first_occurrences_and_counts_are_correct_when_keys_are_split(
    spark, large_scale
):
    deduped_df = _run_line_dedup(table(spark, "documents", _rows()), 10, 2, True)
    assert_rows_equal(deduped_df, _reference_line_dedup(_rows(), 10, 2, True))


def test_bitmaps_run_length_encode_kept_lines(spark):
    docs_df = table(spark, "documents", make_document_rows(["a\nb\nX\nX\nc\nX", "x"]))
    bitmaps = sorted(
        build_keep_bitmaps(docs_df, 2).select("n_lines", "keep_runs").collect()
    )
    assert bitmaps == [(1, []), (6, [(0, 2), (4, 1)])]


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(_run_line_dedup(table(spark, "documents", [])), [])
