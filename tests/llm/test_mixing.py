"""Test Pfair mixing against a sequential earliest-deadline-first scheduler."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from linernotes.llm.common.mixture import Mixture
from linernotes.llm.mixing import apply_schedule, build_pfair_schedule
from linernotes.llm.plans import tempered_schedule
from tests.llm.made_up import EDGE_CASE_TEXTS, make_document_rows, named, table
from tests.support import assert_rows_equal, physical_plan


def _earliest_deadline_first(shares, n_blocks):
    """Yield (source, release, deadline) for each slot until the selected source is exhausted."""
    served = Counter()
    while True:
        windows = {
            source: (
                math.floor(served[source] / share),
                math.ceil((served[source] + 1) / share),
            )
            for source, share in shares.items()
        }
        released = [source for source in shares if windows[source][0] <= served.total()]
        source = min(released, key=lambda name: windows[name][1])
        if served[source] == n_blocks[source]:
            return
        served[source] += 1
        yield source, *windows[source]


@pytest.mark.parametrize("weights", [(17, 1, 1, 1), (5, 4, 2, 1)])
def test_schedule_matches_earliest_deadline_first_with_lag_under_one_block(
    spark, weights
):
    rows = make_document_rows(["Text."] * 700, "aaaabcd")
    mixture = Mixture(dict(zip("abcd", weights)))
    schedule_df = build_pfair_schedule(
        table(spark, "documents", rows), mixture, 3, resolution=60
    )
    assert "Python" not in physical_plan(schedule_df)
    scheduled = schedule_df.collect()
    assert sorted(row.doc_id for row in scheduled) == sorted(
        row[0] for row in named(rows)
    )
    assert len({row.position for row in scheduled}) == len(scheduled)

    shares = {
        source: Fraction(weight, sum(weights))
        for source, weight in mixture.named.items()
    }
    n_blocks = Counter(
        source for source, _ in {(row.source, row.block) for row in scheduled}
    )
    slots = sorted(
        {(r.slot, (r.source, r.release, r.deadline)) for r in scheduled if r.in_mixture}
    )
    assert slots == list(enumerate(_earliest_deadline_first(shares, n_blocks)))
    assert len(slots) > 60
    served = Counter()
    for slot, (source, release, deadline) in slots:
        served[source] += 1
        assert release <= slot < deadline
        assert all(
            abs(served[name] - share * (slot + 1)) < 1 for name, share in shares.items()
        )


def test_weights_apply_by_size_when_document_lengths_differ_across_sources(spark):
    texts = [
        "x" * (5 + n % 7) if n % 10 else "x" * (60 + n % 41) for n in range(600)
    ] + [None, ""]
    rows = make_document_rows(texts, ["long"] + ["short"] * 9)
    docs_df = table(spark, "documents", rows)
    mixture = Mixture({"long": 1, "short": 3})
    mixed_rows = (
        build_pfair_schedule(docs_df, mixture, 50, size="n_chars")
        .filter("in_mixture")
        .collect()
    )
    assert len({row.position for row in mixed_rows}) == len(mixed_rows)
    sizes = {row[0]: row[4] or 1 for row in rows}
    served = Counter()
    for row in sorted(mixed_rows, key=lambda row: row.position):
        served[row.source] += sizes[row.doc_id]
        assert abs(served["long"] - served.total() / 4) < 50 + 100
    assert served["short"] == sum(
        sizes[row[0]] for row in named(rows) if row[3] == "short"
    )


def test_handles_pooled_missing_and_zero_weight_sources_and_duplicate_rows(spark):
    rows = make_document_rows(
        EDGE_CASE_TEXTS * 2, ["a", "a", "a", "a", None, "unnamed", "muted", "muted"]
    )
    docs_df = table(spark, "documents", rows * 2)
    schedule_df = build_pfair_schedule(
        docs_df, Mixture({"a": 2, "absent": 5, "muted": 0}, rest=1), 1
    )
    scheduled = schedule_df.collect()
    assert {(r.slot, r.in_mixture) for r in scheduled if r.source == "muted"} == {
        (None, False)
    }
    mixed_rows = sorted(
        (row for row in scheduled if row.in_mixture), key=lambda row: row.position
    )
    assert [row.source == "a" for row in mixed_rows] == [True, True, False] * 4

    rows_by_id = {row[0]: row for row in rows}
    ordered_df = apply_schedule(docs_df, schedule_df)
    assert ordered_df.columns == docs_df.columns
    assert [row[:5] for row in ordered_df.collect()] == [
        rows_by_id[r.doc_id] for r in mixed_rows for _ in "12"
    ]


def test_empty_input_returns_empty_schedule(spark):
    assert_rows_equal(
        build_pfair_schedule(table(spark, "documents", []), Mixture({"a": 1})), []
    )
    assert_rows_equal(tempered_schedule(table(spark, "documents", [])), [])


def _make_source_documents(sizes):
    sources = [source for source, n in sizes.items() for _ in range(n)]
    return make_document_rows(["Text."] * len(sources), sources)


def test_keeps_all_documents_from_many_equal_sized_sources(spark):
    sizes = {f"s{n:02d}": 10 for n in range(100)}
    scheduled = tempered_schedule(
        table(spark, "documents", _make_source_documents(sizes))
    ).collect()
    assert Counter(row.source for row in scheduled if row.in_mixture) == sizes
    assert {row.target_share for row in scheduled} == {0.01}


def test_long_tail_sources_are_fully_kept_and_meet_deadlines_under_skew(
    spark, either_scale
):
    sizes = {"hot": 6000, None: 3} | {f"mid{n}": 70 + 37 * n for n in range(20)}
    sizes |= {f"tail{n}": 1 + n % 50 for n in range(300)}
    rows = _make_source_documents(sizes)
    duplicate_rows = [row for row in rows if row[3] == "tail20"] * 2
    schedule_df = tempered_schedule(table(spark, "documents", rows + duplicate_rows))
    assert "Python" not in physical_plan(schedule_df)
    scheduled = schedule_df.collect()
    assert (
        len({row.position for row in scheduled})
        == len(scheduled)
        == sum(sizes.values())
    )
    assert all(row.release <= row.slot < row.deadline for row in scheduled)

    mean_size = sum(sizes.values()) / len(sizes)
    quotas = {
        name: math.ceil(min(n, math.sqrt(n * mean_size)) / 4)
        for name, n in sizes.items()
    }
    kept_counts = Counter(row.source for row in scheduled if row.in_mixture)
    assert all(kept_counts[name] == n for name, n in sizes.items() if n <= mean_size)
    assert all(
        kept_counts[name] >= min(n, 4 * quotas[name]) for name, n in sizes.items()
    )

    sorted_sources = sorted(sizes, key=lambda name: (-quotas[name], name or ""))
    shares = {
        name: Fraction(quotas[name], sum(quotas.values())) for name in sorted_sources
    }
    n_blocks = {name: math.ceil(n / 4) for name, n in sizes.items()}
    slots = sorted(
        {(r.slot, (r.source, r.release, r.deadline)) for r in scheduled if r.in_mixture}
    )
    assert slots == list(enumerate(_earliest_deadline_first(shares, n_blocks)))


@pytest.mark.parametrize(
    "weights", [(100_000, 1600, 1690, 7), (math.pi, 0.1 / 3, 0.05, 1e-5)]
)
def test_weights_are_met_without_rounding(spark, weights):
    sizes = {"a": 4000, "b": 90, "c": 90, "d": 1}
    mixture = Mixture(dict(zip(sizes, weights)))
    scheduled = build_pfair_schedule(
        table(spark, "documents", _make_source_documents(sizes)), mixture, 1
    ).collect()
    assert all(row.release <= row.slot < row.deadline for row in scheduled)

    exact_weights = {
        source: Fraction(str(weight)) for source, weight in mixture.named.items()
    }
    shares = {
        source: weight / sum(exact_weights.values())
        for source, weight in exact_weights.items()
    }
    assert {row.source: row.target_share for row in scheduled} == pytest.approx(
        shares, rel=1e-9
    )
    served = Counter()
    for slot, source in sorted(
        (row.slot, row.source) for row in scheduled if row.in_mixture
    ):
        served[source] += 1
        assert all(
            abs(served[name] - share * (slot + 1)) < 1 for name, share in shares.items()
        )
    assert served["a"] == sizes["a"]
