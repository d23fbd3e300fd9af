"""Test sequence packing against a sequential deficit round-robin and the reference tokenizer."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linernotes.llm.common.mixture import Mixture
from linernotes.llm.packing import (
    FRACTION_BITS,
    Rounds,
    pack_documents,
    build_sequences,
)
from linernotes.llm.plans import BYTE_TOKENIZER
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    reference_token_ids,
    named,
    pack_token_ids,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, configured, create_df

WINDOW_TOKENS = 128


def _rows():
    rng = random.Random(0)
    texts = [generate_text(rng, rng.randrange(5, 90)) for _ in range(80)] + [
        generate_text(rng, 3000),
        *EDGE_CASE_TEXTS,
    ]
    return make_document_rows(texts, ["web", "web", "books", None])


def _reference_queue_order(totals, weights, round_tokens):
    """Simulate deficit round-robin and return the queue index of each token in the stream."""
    remaining = list(totals)
    deficits = [0] * len(totals)
    stream = []
    scale = 1 << FRACTION_BITS
    while any(remaining):
        shares = [weight if n else 0 for weight, n in zip(weights, remaining)]
        shares = (
            shares
            if any(shares)
            else [total if n else 0 for total, n in zip(totals, remaining)]
        )
        for queue, share in enumerate(shares):
            if share:
                deficits[queue] += round(
                    max(round_tokens * share / sum(shares), 1) * scale
                )
                n_emitted = min(deficits[queue] // scale, remaining[queue])
                deficits[queue] -= n_emitted * scale
                remaining[queue] -= n_emitted
                stream += [queue] * n_emitted
    return stream


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 90), st.integers(0, 40)), min_size=1, max_size=5),
    st.integers(1, 30),
)
def test_closed_form_matches_sequential_deficit_round_robin(queues, round_tokens):
    totals, weights = zip(*queues)
    stream = np.array(_reference_queue_order(totals, weights, round_tokens), int)
    token_offsets = np.array(
        [np.sum(stream[:n] == queue) for n, queue in enumerate(stream)], int
    )
    rounds = Rounds.plan(totals, weights, round_tokens)
    turn_start, turn_end, position = rounds.turns(
        stream, rounds.round_of(stream, token_offsets)
    )
    assert (position + token_offsets - turn_start).tolist() == list(range(len(stream)))
    assert (token_offsets < turn_end).all()


def _group_pieces_by_window(pieces):
    """Return each window's pieces in offset order, asserting that they are contiguous."""
    windows, position = defaultdict(list), 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, WINDOW_TOKENS) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= WINDOW_TOKENS - piece.offset
        windows[piece.sequence_id].append(piece)
        position += piece.length
    return list(windows.values())


def _count_source_tokens(source, pieces):
    return sum(piece.length for piece in pieces if piece.source == source)


def test_packs_each_token_once_and_windows_match_source_distribution(
    spark, byte_tokenizer
):
    rows = _rows()
    rows += rows[:3]
    pieces_df = pack_documents(
        table(spark, "documents", rows), byte_tokenizer, 0, WINDOW_TOKENS
    )
    pieces = pieces_df.collect()
    ids_by_doc = {
        row[0]: [*reference_token_ids(BYTE_TOKENIZER, row[1]), 0] for row in named(rows)
    }
    for piece in pieces:
        assert piece.doc_tokens == len(ids_by_doc[piece.doc_id])
        assert piece.ids == pack_token_ids(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
    coverage = Counter((p.doc_id, p.start + n) for p in pieces for n in range(p.length))
    assert coverage == Counter(
        (row[0], n) for row in named(rows) for n in range(len(ids_by_doc[row[0]]))
    )

    windows = _group_pieces_by_window(pieces)
    for source in ("web", "books", None):
        target_tokens = (
            WINDOW_TOKENS * _count_source_tokens(source, pieces) / coverage.total()
        )
        assert all(
            abs(_count_source_tokens(source, window) - target_tokens) < 3
            for window in windows[:-1]
        )

    contents = (b"".join(piece.ids for piece in window) for window in windows)
    padded = [
        (content + pack_token_ids([9] * WINDOW_TOKENS))[: 4 * WINDOW_TOKENS]
        for content in contents
    ]
    assert_rows_equal(
        build_sequences(pieces_df, 9, WINDOW_TOKENS).drop("piece_lengths"),
        enumerate(padded),
    )


def test_custom_mixture_holds_until_a_queue_is_exhausted_regardless_of_partitioning(
    spark, byte_tokenizer
):
    docs_df = table(spark, "documents", _rows())
    mixture = Mixture({"web": 1, "books": 3})
    pieces = pack_documents(
        docs_df, byte_tokenizer, 0, WINDOW_TOKENS, mixture
    ).collect()
    windows = _group_pieces_by_window(pieces)
    n_mixed = _count_source_tokens("books", pieces) // 96
    assert {
        (_count_source_tokens("web", w), _count_source_tokens("books", w))
        for w in windows[:n_mixed]
    } == {(32, 96)}
    assert {piece.source for piece in windows[-1]} == {None}

    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, small_batch_conf):
        assert_rows_equal(
            pack_documents(
                docs_df.repartition(5), byte_tokenizer, 0, WINDOW_TOKENS, mixture
            ),
            pieces,
        )


def test_window_with_power_of_two_length_is_not_padded(spark):
    rows = [
        (0, 0, 3, pack_token_ids([1, 2, 3])),
        (1, 1, 3, pack_token_ids([5, 6, 7])),
        (1, 0, 1, pack_token_ids([4])),
    ]
    pieces_df = create_df(
        spark, rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    expected = [
        (0, [3], pack_token_ids([1, 2, 3, 9, 9, 9])),
        (1, [1, 3], pack_token_ids([4, 5, 6, 7])),
    ]
    assert_rows_equal(build_sequences(pieces_df, pad_id=9, window=6), expected)


def test_empty_input_returns_no_pieces(spark, byte_tokenizer):
    assert_rows_equal(
        pack_documents(table(spark, "documents", []), byte_tokenizer, 0), []
    )


@pytest.mark.parametrize(
    "sources",
    [
        [f"s{n}" for n in range(100)],
        ["hot"] * 150 + [None] * 20 + [f"s{n}" for n in range(300)] + ["s0", "s1"],
        ["hot"] * 400 + ["rare"],
    ],
    ids=["equal", "long_tail", "one_rare"],
)
def test_preserves_source_shares_with_many_or_rare_sources(
    spark, byte_tokenizer, sources
):
    text = generate_text(random.Random(0), 8)
    rows = make_document_rows([text] * len(sources), sources)
    ids = reference_token_ids(BYTE_TOKENIZER, text)
    pieces = pack_documents(
        table(spark, "documents", rows), byte_tokenizer, 0, WINDOW_TOKENS
    ).collect()
    shares = {source: n / len(sources) for source, n in Counter(sources).items()}
    contents, emitted = defaultdict(bytes), Counter()
    for window in _group_pieces_by_window(pieces):
        for piece in window:
            assert 4 * piece.start == len(contents[piece.doc_id])
            assert piece.doc_tokens == len(ids) + 1
            contents[piece.doc_id] += piece.ids
            emitted[piece.source] += piece.length
        n_emitted = emitted.total()
        # Allow two tokens of error: the first queue offsets up to one token of deficit per other queue.
        assert (
            max(
                abs(emitted[source] - share * n_emitted)
                for source, share in shares.items()
            )
            <= 2
        )
    assert contents == {row[0]: pack_token_ids([*ids, 0]) for row in named(rows)}
