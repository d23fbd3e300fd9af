"""Near-duplicate document detection using the Hamming distance between SimHash fingerprints.

The search is exact, by the generalised pigeonhole principle (Qin et al., "GPH", ICDE 2018). Split
the bits into ``m`` partitions with thresholds ``t[i] >= -1`` that sum to ``d - m + 1``. Two
fingerprints within ``d`` bits then differ by at most ``t[i]`` bits in some partition ``i``.
Thresholds are chosen per fingerprint to minimise the expected number of candidates, which favours
the partitions where its key is most selective.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.llm.common.batches import (
    split_batches_by_bytes,
    iter_chunks,
    expand_counts,
    sizes_to_offsets,
    iter_slices_by_size,
)
from linernotes.llm.common.columns import text_or_empty
from linernotes.llm.common.components import connected_components, union_roots
from linernotes.llm.common.tiles import compare_in_tiles
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.ranking import top_k_per_group
from linernotes.scaling.skew import Lookup, repartition_if_small

FINGERPRINT_BITS = 64
_SEED = 42

# Maximum bit width of a histogram section. Sections are assumed to be independent.
_SECTION_BITS = 11

# Maximum key width in bits for a task's direct-address lookup table.
_TABLE_BITS = 20

# Maximum number of hashes, keys or candidates that a task holds in memory at once.
_CHUNK_SIZE = 1 << 19


def fingerprint(text: bytes, shingle_words: int = 4) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text by majority vote over XXH64 shingle hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Text shorter than one shingle forms a
    single shingle, and text with no words hashes to zero. A tied vote sets the bit to 0.
    """
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    votes = np.zeros(FINGERPRINT_BITS, np.int64)
    for chunk in iter_chunks(hashes, np.iinfo(np.uint16).max):
        votes += _unpack_bits(chunk).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<i8")[0])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster near-duplicate ``(doc_id, text)`` rows into ``(doc_id, fingerprint, component_id)``.

    Documents match if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the minimum id in the connected component. Text is never truncated. Null or
    blank text has fingerprint zero and is matched as usual. Rows sharing an id are treated as one
    document with their minimum fingerprint. Rows with a null id and extra columns are ignored.
    Empty input returns no rows.
    """

    def hash_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            values = [
                fingerprint(text, shingle_words) for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": values})

    texts = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty("text").cast("binary")
    )
    texts = repartition_if_small(
        texts.toDF("doc_id", "text").filter(F.col("doc_id").isNotNull())
    )
    hashed = texts.mapInArrow(hash_texts, "doc_id bigint, fingerprint bigint")
    fingerprints = hashed.groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint")
    )
    return cluster_fingerprints(checkpoint(fingerprints), max_distance)


def one_per_group(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep the first row of each ``find_near_duplicates`` cluster, ordered by id and then text."""
    canonical = clusters.filter(F.col("doc_id") == F.col("component_id"))
    rows = docs.select("doc_id", F.struct("*").alias("doc")).join(
        canonical, "doc_id", "left_semi"
    )
    return top_k_per_group(rows, ["doc_id"], ["doc.text"], 1).select("doc.*")


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    n_partitions: int = 3,
    cell_rows: int = 16_384,
) -> DataFrame:
    """Add ``component_id`` to a materialized ``(doc_id, fingerprint)`` DataFrame with unique ids.

    Fingerprints are deduplicated before the search. Each bit partition's index is bucketed by its
    leading bits into cells of about ``cell_rows`` rows, and a fingerprint is routed once to each
    cell that it probes.
    """
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("n")
    )
    distinct_df = checkpoint(groups)
    index = PigeonholeIndex.fit(distinct_df, max_distance, n_partitions, cell_rows)
    schema = (
        "cell bigint, id bigint, fingerprint bigint, is_member boolean, radius tinyint"
    )
    routed = checkpoint(distinct_df.mapInArrow(index.route, schema))
    edges = compare_in_tiles(
        routed.filter("is_member").select("cell", "id", "fingerprint"),
        routed.filter(F.col("radius") >= 0).drop("is_member"),
        lambda members, probes: index.spanning_links(members, probes),
        "id bigint, other bigint",
        max_members=2 * cell_rows,
        max_probes=16 * cell_rows,
    )
    clusters = (
        distinct_df.join(connected_components(edges), "id", "left")
        .filter((F.col("n") > 1) | F.col("component_id").isNotNull())
        .select("fingerprint", F.coalesce("component_id", "id").alias("least"))
    )
    labelled = Lookup.of(clusters).join_onto(fingerprints, ["fingerprint"], "left")
    component_id = F.coalesce("least", "doc_id").alias("component_id")
    return labelled.select("doc_id", "fingerprint", component_id)


def partition_bits(
    cooccurrences: np.ndarray, n_rows: int, n_partitions: int
) -> list[np.ndarray]:
    """Split the bits into equal partitions, greedily adding the most correlated bit to each.

    ``cooccurrences[i, j]`` counts the rows with both bits set. Grouping correlated bits keeps the
    other partitions selective, and threshold allocation then favours those.
    """
    frequencies = cooccurrences / max(n_rows, 1)
    covariance = frequencies - np.outer(frequencies.diagonal(), frequencies.diagonal())
    stddevs = np.sqrt(covariance.diagonal()) + 1e-9
    correlation = np.abs(covariance) / np.outer(stddevs, stddevs)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for width in map(len, np.array_split(unassigned, n_partitions)):
        selected: list[int] = []
        while len(selected) < width:
            scores = correlation[np.ix_(unassigned, selected or unassigned)].sum(axis=1)
            selected.append(unassigned.pop(scores.argmax()))
        partitions.append(np.array(selected))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find each row's minimum-cost thresholds by dynamic programming over the partitions.

    ``costs[partition, row, t + 1]`` is the cost of threshold ``t``, from -1 up to the maximum
    distance. For the search to be exact, the values ``t + 1`` must sum to that distance plus one.
    """
    n_partitions, n_rows, n_levels = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        total_costs = np.full((n_rows, n_levels, n_levels), np.inf)
        for level in range(n_levels):
            total_costs[:, level:, level] = (
                min_costs[:, : n_levels - level] + cost[:, [level]]
            )
        min_costs = total_costs.min(axis=2)
        backpointers.append(total_costs.argmin(axis=2))
    levels = np.zeros((n_partitions, n_rows), np.int64)
    levels[0] = n_levels - 1
    for partition in range(n_partitions - 1, 0, -1):
        levels[partition] = backpointers[partition - 1][np.arange(n_rows), levels[0]]
        levels[0] -= levels[partition]
    return levels - 1


@dataclass(frozen=True)
class PigeonholeIndex:
    """Bit partitions and fixed-size statistics for estimating candidate counts.

    ``shells[partition][section][value, d]`` is the fraction of fingerprints whose bits in that
    section are at Hamming distance exactly ``d`` from the value. A cell holds the keys of one
    partition that share a prefix of ``cell_bits`` bits.
    """

    partitions: list[np.ndarray]
    shells: list[list[np.ndarray]]
    n_rows: int
    max_distance: int
    cell_bits: int

    @classmethod
    def fit(
        cls,
        distinct_df: DataFrame,
        max_distance: int,
        n_partitions: int,
        cell_rows: int,
    ) -> "PigeonholeIndex":
        """Compute bit correlations and then value counts over all distinct fingerprints."""
        if not 2 <= n_partitions <= FINGERPRINT_BITS // 2:
            raise ValueError(
                f"There must be between 2 and {FINGERPRINT_BITS // 2} partitions."
            )
        n_rows = distinct_df.count()
        cooccurrences = _aggregate_bit_counts(
            distinct_df, _count_bit_cooccurrences, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        )
        partitions = partition_bits(cooccurrences, n_rows, n_partitions)
        sections = [
            section
            for partition in partitions
            for section in _split_into_sections(partition)
        ]

        def count_section_values(bits: np.ndarray) -> np.ndarray:
            values = (_key_from_bits(bits, section) for section in sections)
            return np.array(
                [np.bincount(value, minlength=1 << _SECTION_BITS) for value in values]
            )

        counts = _aggregate_bit_counts(
            distinct_df, count_section_values, (len(sections), 1 << _SECTION_BITS)
        )
        histograms = (
            _hamming_distance_histograms(frequencies, max_distance)
            for frequencies in counts / max(n_rows, 1)
        )
        shells = [
            [next(histograms) for _ in _split_into_sections(partition)]
            for partition in partitions
        ]
        target_bits = math.ceil(math.log2(max(n_rows / cell_rows, 1)))
        cell_bits = min(
            max(target_bits, len(partitions[0]) - _TABLE_BITS), len(partitions[-1])
        )
        return cls(partitions, shells, n_rows, max_distance, cell_bits)

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate the costs for ``allocate_thresholds`` as candidates plus key lookups."""
        radii = range(self.max_distance + 1)
        costs = np.zeros((len(self.partitions), len(bits), len(radii) + 1))
        for cost, partition, histograms in zip(costs, self.partitions, self.shells):
            frequencies, *others = (
                h[_key_from_bits(bits, s)]
                for h, s in zip(histograms, _split_into_sections(partition))
            )
            for other in others:
                frequencies = np.stack(
                    [(frequencies[:, : d + 1] * other[:, d::-1]).sum(1) for d in radii],
                    1,
                )
            n_keys = [math.comb(len(partition), d) for d in radii]
            cost[:, 1:] = (self.n_rows * frequencies + n_keys).cumsum(axis=1)
        return costs

    def route(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit one row for each cell that a fingerprint belongs to or must probe.

        ``radius`` is the threshold remaining for the bits after the cell prefix.
        """
        for batch in batches:
            ids = batch["id"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            bits = _unpack_bits(fingerprints)
            for partition_id, thresholds in enumerate(
                allocate_thresholds(self.costs(bits))
            ):
                prefixes = _key_from_bits(
                    bits, self.partitions[partition_id][: self.cell_bits]
                )
                for rows, masks in _iter_flip_masks(
                    self.cell_bits, np.maximum(thresholds, 0)
                ):
                    yield pa.record_batch(
                        {
                            "cell": partition_id << self.cell_bits
                            | prefixes[rows] ^ masks,
                            "id": ids[rows],
                            "fingerprint": fingerprints[rows],
                            "is_member": masks == 0,
                            "radius": (
                                thresholds[rows] - np.bitwise_count(masks)
                            ).astype(np.int8),
                        }
                    )

    def spanning_links(self, members: pa.Table, probes: pa.Table) -> pa.Table:
        """Probe one tile, verify the candidates and return a spanning forest of the matches."""
        all_ids = np.concatenate([members["id"].to_numpy(), probes["id"].to_numpy()])
        ids, nodes = np.unique(all_ids, return_inverse=True)
        roots = np.arange(len(ids))
        member_hashes, probe_hashes = (
            side["fingerprint"].to_numpy().view("<u8") for side in (members, probes)
        )
        if len(member_hashes) and len(probe_hashes):
            partition = self.partitions[members["cell"][0].as_py() >> self.cell_bits]
            radii = probes["radius"].to_numpy()
            for member_rows, probe_rows in _iter_candidate_pairs(
                member_hashes, probe_hashes, partition[self.cell_bits :], radii
            ):
                is_match = (
                    np.bitwise_count(
                        member_hashes[member_rows] ^ probe_hashes[probe_rows]
                    )
                    <= self.max_distance
                )
                union_roots(
                    roots,
                    nodes[member_rows[is_match]],
                    nodes[len(member_hashes) + probe_rows[is_match]],
                )
        non_roots = np.flatnonzero(roots != np.arange(len(ids)))
        return pa.table({"id": ids[non_roots], "other": ids[roots[non_roots]]})


def _iter_candidate_pairs(
    member_hashes: np.ndarray,
    probe_hashes: np.ndarray,
    positions: np.ndarray,
    radii: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (member, probe) row indices of pairs within the probe's radius at ``positions``."""
    member_keys, probe_keys = (
        _key_from_bits(_unpack_bits(hashes), positions)
        for hashes in (member_hashes, probe_hashes)
    )
    order = member_keys.argsort()
    offsets = sizes_to_offsets(np.bincount(member_keys, minlength=1 << len(positions)))
    for rows, masks in _iter_flip_masks(len(positions), radii):
        keys = probe_keys[rows] ^ masks
        starts = offsets[keys]
        sizes = offsets[keys + 1] - offsets[keys]
        for span in iter_slices_by_size(sizes, _CHUNK_SIZE):
            key_indices, bucket_positions = expand_counts(sizes[span])
            yield order[starts[span][key_indices] + bucket_positions], rows[span][
                key_indices
            ]


def _iter_flip_masks(
    width: int, radii: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row index with every ``width``-bit mask whose popcount is within its radius."""
    distances = range(int(radii.max(initial=0)) + 1)
    bit_combinations = (
        bits for distance in distances for bits in combinations(range(width), distance)
    )
    masks = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    n_masks = np.cumsum([math.comb(width, distance) for distance in distances])[radii]
    for span in iter_slices_by_size(n_masks, _CHUNK_SIZE):
        rows, mask_indices = expand_counts(n_masks[span])
        yield span.start + rows, masks[mask_indices]


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )


def _key_from_bits(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    key = np.zeros(len(bits), np.int64)
    for position in positions:
        key = key << 1 | bits[:, position]
    return key


def _split_into_sections(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / _SECTION_BITS))


def _count_bit_cooccurrences(bits: np.ndarray) -> np.ndarray:
    float_bits = bits.astype(np.float64)
    return (float_bits.T @ float_bits).astype(np.int64)


def _hamming_distance_histograms(
    frequencies: np.ndarray, max_distance: int
) -> np.ndarray:
    """For each value, sum the frequencies of the values at each Hamming distance from it."""
    histograms = np.zeros((len(frequencies), max_distance + 1), np.float32)
    histograms[:, 0] = frequencies
    for bit in range(_SECTION_BITS):
        histograms[:, 1:] += histograms[np.arange(len(frequencies)) ^ 1 << bit, :-1]
    return histograms


def _aggregate_bit_counts(
    distinct_df: DataFrame,
    count_fn: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply ``count_fn`` to batches of fingerprint bits and sum its fixed-shape output in Spark."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (
            count_fn(_unpack_bits(batch["fingerprint"].to_numpy())) for batch in batches
        )
        flat_counts = sum(counts, np.zeros(shape, np.int64)).ravel()
        yield pa.record_batch(
            {"slot": np.flatnonzero(flat_counts), "n": flat_counts[flat_counts > 0]}
        )

    partial_counts = distinct_df.select("fingerprint").mapInArrow(
        count_partition, "slot bigint, n bigint"
    )
    slots, counts = partial_counts.groupBy("slot").sum("n").toArrow().columns
    total = np.zeros(shape, np.int64)
    total.flat[slots.to_numpy()] = counts.to_numpy()
    return total
