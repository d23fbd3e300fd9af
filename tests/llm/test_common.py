"""Test the utilities shared by the corpus operators."""

import random
from collections import Counter
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from linernotes.llm.common import tokens
from linernotes.llm.common.components import connected_components, union_roots
from linernotes.llm.common.mixture import Mixture
from linernotes.llm.common.prefix_sums import with_offsets
from linernotes.llm.common.sorted_files import StagedFile, range_partition_id
from linernotes.llm.common.tiles import compare_in_tiles
from linernotes.llm.plans import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    reference_token_ids,
    library_tokenizer,
    generate_text,
)
from tests.support import assert_rows_equal, configured, create_df

FRAGMENTS = [*"aZ7.,'!é世🎵Σ \n\t\r\x1c\x85  ́", "  ", "'s", "the", "<|endoftext|>"]


@cache
def _make_encoder(name):
    return tokens.WordEncoder(library_tokenizer(name).to_str())


def _encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    assert _encode_texts(_make_encoder(name), texts) == [
        reference_token_ids(name, text) for text in texts
    ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_WORDS", 50)
    rng = random.Random(0)
    for _ in range(5):
        texts = [generate_text(rng, 30), *EDGE_CASE_TEXTS]
        expected = [reference_token_ids(BYTE_TOKENIZER, text) for text in texts]
        assert _encode_texts(_make_encoder(BYTE_TOKENIZER), texts) == expected


def test_falls_back_to_full_text_encoding_when_word_splitting_is_unsafe():
    tokenizer = Tokenizer.from_str(library_tokenizer(BYTE_TOKENIZER).to_str())
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    text = "One, two.\nThree"
    assert _encode_texts(tokens.WordEncoder(tokenizer.to_str()), [text]) == [
        tokenizer.encode(text).ids
    ]


def test_offsets_continue_across_range_partitions_of_skewed_key(spark):
    rows = [(0 if n % 3 else n % 5, n, n % 7) for n in range(300)]
    totals, expected = Counter(), []
    for key, turn, size in rows:
        expected.append((key, turn, size, totals[key]))
        totals[key] += size
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        df = create_df(spark, rows[::-1], "key int, turn int, size int")
        assert_rows_equal(with_offsets(df, "key", ["turn"], "size"), expected)


def test_connected_components_of_shuffled_chain_and_star_centered_on_max_id(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *pairwise(chain),
        *((n, 200) for n in range(100, 200)),
        (300, 300),
        (100, 200),
    ]
    expected = [(n, 0) for n in range(1, 40)] + [(n, 100) for n in range(101, 201)]
    assert_rows_equal(
        connected_components(create_df(spark, edges, "id bigint, other bigint")),
        expected,
    )

    roots = np.arange(301)
    union_roots(roots, *np.array(edges).T)
    assert [(n, root) for n, root in enumerate(roots) if n != root] == expected


def test_skewed_cell_is_split_into_tiles_that_compare_each_pair_once(spark):
    df = spark.range(600).select(
        "id", F.greatest(F.col("id") - 399, F.lit(0)).alias("cell")
    )

    def count_tile_rows(members, probes):
        return pa.table(
            {"n_members": [members.num_rows], "n_probes": [probes.num_rows]}
        )

    tiles = compare_in_tiles(
        df, df, count_tile_rows, "n_members bigint, n_probes bigint", 100, 50
    ).collect()
    assert sum(n_members * n_probes for n_members, n_probes in tiles) == 400**2 + 200
    assert all(n_members < 150 and n_probes < 75 for n_members, n_probes in tiles)


def test_partition_count_scales_with_tile_count(spark):
    df = spark.range(4000).select("id", (F.col("id") % 1000).alias("cell"))
    result_df = compare_in_tiles(
        df, df, lambda members, _: members.select(["id"]), "id bigint", 2, 2
    )
    assert result_df.rdd.getNumPartitions() == 1000


def test_rare_and_null_sources_are_pooled_until_pool_reaches_min_share(spark):
    sizes = [("big", 800), ("mid", 150), ("small", 46), ("rare", 3), (None, 1)]
    df = create_df(spark, sizes, "source string, size int")
    mixture = Mixture.measure(df, F.col("size"), min_share=0.01)
    assert mixture == Mixture({"big": 800, "mid": 150}, 50)
    assert [row.queue for row in df.select(mixture.queue()).collect()] == [
        0,
        1,
        2,
        2,
        2,
    ]


def test_tempering_only_reduces_weights_above_the_mean():
    mixture = Mixture({"big": 400, "a": 25, "b": 25, "c": 25}, rest=25)
    assert mixture.tempered(0.5).weights == [200, 25, 25, 25, 25]
    with pytest.raises(ValueError):
        Mixture({"a": -1})


@pytest.mark.parametrize("starts", [[], [4], [-3, 0, 0, 2, 7, 8, 9, 11]])
def test_range_partition_id_matches_linear_scan(spark, starts):
    result_df = spark.range(-5, 13).select(
        "id", range_partition_id(F.col("id"), starts)
    )
    assert_rows_equal(
        result_df, [(n, sum(start <= n for start in starts)) for n in range(-5, 13)]
    )


def test_staged_file_discards_uncommitted_data_and_never_overwrites(tmp_path):
    (tmp_path / "taken").write_bytes(b"old")
    with pytest.raises(ZeroDivisionError), StagedFile(tmp_path.as_uri()) as file:
        file.write(b"half")
        raise ZeroDivisionError
    with StagedFile(tmp_path.as_uri()) as file:
        file.write(b"new")
        file.commit("taken")
    assert [path.read_bytes() for path in tmp_path.iterdir()] == [b"old"]
