"""Test the co-trained classifier on held-out documents. The low-quality examples are synthetic."""

import random

import numpy as np
import pytest

from linernotes.llm import quality
from linernotes.llm.tables import read_table
from tests.llm.made_up import EDGE_CASE_TEXTS, make_document_rows, generate_text, table
from tests.support import assert_rows_equal, physical_plan


def _make_corpus():
    """Return documents and labels for a corpus with two kinds of low-quality text.

    Only the uppercase kind is labelled. All low-quality documents share one source, except for
    a single unlabelled one with a null source.
    """
    rng = random.Random(0)
    clean = [(generate_text(rng, 80), "press") for _ in range(500)]
    uppercase = [(generate_text(rng, 80).upper(), "farm") for _ in range(100)]
    noisy = [(generate_text(rng, 80).replace(" ", "~~ "), "farm") for _ in range(200)]
    noisy_null_source = [(generate_text(rng, 80).replace(" ", "~~ "), None)]
    pages = enumerate(clean + uppercase + noisy + noisy_null_source)
    labels = [(n, 1) for n in range(200)] + [(n, 0) for n in range(500, 600)]
    return [(n, text, "en", source, 600) for n, (text, source) in pages], labels


def test_text_view_learns_unlabelled_noise_from_metadata_pseudo_labels(spark):
    docs, labels = _make_corpus()
    views = quality.build_document_views(
        table(spark, "documents", docs), table(spark, "labels", labels)
    )
    baseline, co_trained = (
        quality.co_train(views, quality.CoTrainingSettings(rounds=n)) for n in (0, 2)
    )
    assert min(co_trained.exchanged[0].values()) > 0
    baseline_rows, co_trained_rows = (
        sorted(model.score(views).collect()) for model in (baseline, co_trained)
    )
    assert baseline_rows[-1].content_score > 0.5 > co_trained_rows[-1].content_score
    assert [row.keep for row in co_trained_rows] == [True] * 500 + [False] * 301


def test_held_out_accuracy_and_calibration_on_sample_data(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    views = quality.build_document_views(docs_df, labels_df.where("doc_id % 3 > 0"))
    scored_df = quality.co_train(
        views, quality.CoTrainingSettings(max_labelled=250)
    ).score(views)
    held_out = scored_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id").toPandas()
    assert np.mean(held_out.keep == held_out.quality) >= 0.97
    assert held_out.keep[held_out.quality == 1].mean() >= 0.99
    assert np.mean((held_out.score - held_out.quality) ** 2) < 0.03


def test_handles_edge_case_rows_and_invalid_labels(spark):
    docs, labels = _make_corpus()
    edge_case_rows = [
        (1000 + n, text, None, None, -n or None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    edge_case_rows += [
        (None, *docs[0][1:]),
        docs[0],
        (2000, generate_text(random.Random(1), 30_000), "", "", 0),
    ]
    labels += [(0, 1), (1, 0), (2, None), (300, 7), (None, 0), (5000, 0)]
    docs_df = table(spark, "documents", docs + edge_case_rows)
    views = quality.build_document_views(docs_df, table(spark, "labels", labels))
    model = quality.co_train(views, quality.CoTrainingSettings(rounds=1))
    scored_rows = model.score(views).collect()
    assert len(scored_rows) == len(docs + edge_case_rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [rows_by_id[n].label for n in (0, 1, 2, 300, None)] == [
        1,
        None,
        1,
        None,
        None,
    ]
    assert [rows_by_id[n].score for n in (1000, 1001, 1002)] == [0, 0, 0]
    assert rows_by_id[None].score == pytest.approx(rows_by_id[0].score)

    accepted_df = model.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert physical_plan(accepted_df).count("ArrowEvalPython") == 1
    assert_rows_equal(
        accepted_df.select("doc_id"), [(row.doc_id,) for row in scored_rows if row.keep]
    )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []])
def test_keeps_all_non_blank_documents_when_a_label_class_is_missing(spark, texts):
    rows = make_document_rows(texts) if texts else []
    docs_df = table(spark, "documents", rows)
    labels_df = table(spark, "labels", [(1, 0), (8, 0)])
    model = quality.co_train(quality.build_document_views(docs_df, labels_df))
    non_blank_ids = [(row[0],) for row in rows if (row[1] or "").encode().strip()]
    assert_rows_equal(model.accepted(docs_df).select("doc_id"), non_blank_ids)
