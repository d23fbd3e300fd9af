"""Test SimHash clustering against a brute-force pairwise comparison of fingerprints."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from linernotes.llm import simhash
from linernotes.llm.common.components import union_roots
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    named,
    generate_text,
    table,
)
from tests.support import assert_rows_equal, create_df


def _reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0d]+", lowered)
    shingles = [
        " ".join(words[n : n + 4]) for n in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    bits = [
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    ]
    return sum(-(1 << bit) if bit == 63 else 1 << bit for bit in bits)


def _brute_force_clusters(fingerprints, max_distance):
    ids, values = zip(*sorted(fingerprints))
    unsigned = np.array(values).view(np.uint64)
    roots = np.arange(len(ids))
    union_roots(
        roots,
        *np.nonzero(np.bitwise_count(unsigned[:, None] ^ unsigned) <= max_distance),
    )
    return [
        (doc_id, value, ids[root]) for doc_id, value, root in zip(ids, values, roots)
    ]


def test_fingerprint_counters_do_not_overflow_on_long_text():
    text = "a b c d " * 17_000 + "e f g h " * 16_000
    assert simhash.fingerprint(text.encode()) == _reference_fingerprint(text)


def test_allocated_thresholds_minimize_cost_subject_to_required_sum():
    costs = np.random.default_rng(0).random((3, 50, 6)).cumsum(axis=2)
    feasible_levels = [
        levels for levels in itertools.product(range(6), repeat=3) if sum(levels) == 5
    ]
    for row, thresholds in enumerate(simhash.allocate_thresholds(costs).T):
        optimal_levels = min(
            feasible_levels, key=lambda levels: costs[range(3), row, levels].sum()
        )
        assert tuple(thresholds + 1) == optimal_levels


def test_correlated_bits_are_grouped_into_least_probed_partition(spark):
    bits = np.random.default_rng(1).integers(2, size=(4000, 64))
    bits[:, 1::3] = bits[:, [1]]
    values = np.packbits(bits, axis=1, bitorder="little").view("<i8")
    fingerprints_df = create_df(spark, values.tolist(), "fingerprint bigint")
    index = simhash.PigeonholeIndex.fit(
        fingerprints_df, 4, n_partitions=3, cell_rows=1000
    )
    assert set(range(1, 64, 3)) <= set(index.partitions[0])
    assert sorted(np.concatenate(index.partitions)) == list(range(64))
    assert (simhash.allocate_thresholds(index.costs(bits))[0] == -1).all()


@pytest.mark.parametrize(("max_distance", "n_partitions"), [(4, 3), (6, 5)])
def test_finds_all_matches_at_max_distance_and_in_dense_clusters(
    spark, max_distance, n_partitions
):
    rng = random.Random(2)

    def flip_bits(value, count):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), count))

    values = [rng.getrandbits(64) for _ in range(600)]
    values += [flip_bits(value, max_distance + n % 2) for n, value in enumerate(values)]
    values += [flip_bits(values[0], rng.randrange(9)) for _ in range(600)] + [
        values[1]
    ] * 200
    fingerprints = list(enumerate(np.array(values, np.uint64).view(np.int64).tolist()))
    fingerprints_df = create_df(
        spark, fingerprints, "doc_id bigint, fingerprint bigint"
    )
    clusters_df = simhash.cluster_fingerprints(
        fingerprints_df, max_distance, n_partitions, cell_rows=100
    )
    assert_rows_equal(clusters_df, _brute_force_clusters(fingerprints, max_distance))


def test_deduplicates_documents_with_near_duplicates_and_edge_case_rows(spark):
    rng = random.Random(3)
    texts = [generate_text(rng, 400) for _ in range(20)]
    texts += [
        texts[0],
        texts[1].replace("ka", "KA"),
        texts[2] + " more",
        *EDGE_CASE_TEXTS,
    ]
    rows = make_document_rows(texts)
    docs_df = table(spark, "documents", rows + rows[:5])
    clusters_df = simhash.find_near_duplicates(docs_df)
    expected = _brute_force_clusters(
        [(row[0], _reference_fingerprint(row[1])) for row in named(rows)], 4
    )
    assert_rows_equal(clusters_df, expected)

    canonical_ids = {component_id for *_, component_id in expected}
    assert len(canonical_ids) == len(texts) - 5
    deduped_df = simhash.one_per_group(docs_df, clusters_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select(docs_df.columns[:5]),
        [row for row in rows if row[0] in canonical_ids],
    )


def test_empty_input_returns_no_clusters(spark):
    assert_rows_equal(simhash.find_near_duplicates(table(spark, "documents", [])), [])
