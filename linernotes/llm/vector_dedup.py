"""Near-duplicate embedding detection using inverted lists and product quantisation (IVF-PQ).

Following Jégou et al., "Product Quantization for Nearest Neighbor Search" (2011), each vector is
assigned to its nearest coarse centroid and its residual is encoded as one byte per subspace. Each
vector then probes every list whose centroid is nearly as close as its own, estimates dot products
with the members from lookup tables, and verifies candidates by exact cosine similarity. A vector
far from any list boundary probes few other lists, while one in a dense cluster of near-duplicates
probes all the lists that the cluster spans.

The estimate causes no false negatives, because its threshold accounts for each member's
quantisation error. A pair is missed only if neither vector probes the other's list.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.kernels.arrow import to_matrix, to_unit_matrix, normalize_rows
from linernotes.llm.common.batches import (
    iter_chunks,
    sizes_to_offsets,
    to_binary_array,
    to_bytes,
)
from linernotes.llm.common.columns import (
    long_array_literal,
    deterministic_uniform,
    hash128,
)
from linernotes.llm.common.components import connected_components, union_roots
from linernotes.llm.common.embeddings import infer_dimensions, is_valid_embedding
from linernotes.llm.common.tiles import compare_in_tiles
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup

_N_CODEWORDS = 256
_KMEANS_STEPS = 8
_ROWS_PER_CENTROID = 32
_N_CALIBRATION_PAIRS = 2048

# Upper bound on the rounding error of a single-precision estimate.
_ESTIMATE_TOLERANCE = 1e-4

# Maximum number of matrix elements processed at once.
_CHUNK_SIZE = 1 << 20

_ENCODED_SCHEMA = "home int, probes array<int>, codes binary, bar float"


@dataclass(frozen=True)
class QuantiserSettings:
    """Settings for training and partitioning the index.

    Centroids and codewords are trained on a sample of at most ``sample_values`` scalars, and then
    every row is indexed. Enough lists are probed to reach ``recall`` for pairs at the similarity
    threshold; closer pairs have higher recall. Short lists are packed into cells of about
    ``cell_rows`` rows.
    """

    subspace_dimensions: int = 8
    sample_values: int = 1 << 23
    recall: float = 0.99
    cell_rows: int = 8192
    seed: int = 0


@dataclass(frozen=True)
class Quantiser:
    """IVF-PQ quantiser with coarse centroids and residual ``codebooks[subspace, code]``.

    A vector probes its two nearest lists, plus every list within ``margin`` of the nearest as
    measured by ``_relative_centroid_distances``.
    """

    centroids: np.ndarray
    codebooks: np.ndarray
    margin: float
    min_cosine: float

    @classmethod
    def fit(
        cls,
        unit_vectors: np.ndarray,
        n_lists: int,
        min_cosine: float,
        settings: QuantiserSettings,
    ) -> "Quantiser":
        """Train centroids and codebooks by k-means on sampled unit vectors, then set the margin.

        The margin is calibrated on a holdout set because training vectors lie closer to the
        centroids and would underestimate the number of probes needed.
        """
        rng = np.random.default_rng(settings.seed)
        unit_vectors = rng.permutation(unit_vectors).astype(np.float32)
        n_holdout = min(_N_CALIBRATION_PAIRS, len(unit_vectors) // 2)
        holdout = unit_vectors[: max(n_holdout, 1)]
        train = unit_vectors[n_holdout:]
        centroids = _fit_kmeans(train, n_lists)
        codebook_sample = train[: _N_CODEWORDS * _ROWS_PER_CENTROID]
        residuals = codebook_sample - centroids[_nearest(codebook_sample, centroids)]
        subspaces = _split_into_subspaces(residuals, settings.subspace_dimensions)
        codebooks = np.stack(
            [_fit_kmeans(subspace, _N_CODEWORDS) for subspace in subspaces]
        )
        margin = _calibrate_margin(holdout, centroids, min_cosine, settings.recall, rng)
        return cls(centroids, codebooks, margin, min_cosine)

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Append ``home`` (assigned list), ``probes`` (probed lists), PQ ``codes`` and ``bar``.

        ``bar`` is the candidate threshold: the minimum dot product a unit query can have with the
        reconstructed vector and still match the original. Their angle is at most the match angle
        plus the angular quantisation error.
        """
        n_lists, dimensions = self.centroids.shape
        n_subspaces, _, width = self.codebooks.shape
        for rows in (
            chunk
            for batch in batches
            for chunk in iter_chunks(batch, _CHUNK_SIZE // n_lists)
        ):
            unit_vectors = to_unit_matrix(rows["embedding"], dimensions)
            list_ids, probes = self._lists(unit_vectors)
            assigned_centroids = self.centroids[list_ids]
            subspaces = _split_into_subspaces(
                (unit_vectors - assigned_centroids).astype(np.float32), width
            )
            codes = np.column_stack(
                list(map(_nearest, subspaces, self.codebooks))
            ).astype(np.uint8)
            residuals = self.codebooks[np.arange(n_subspaces), codes].reshape(
                len(unit_vectors), -1
            )
            reconstructed = assigned_centroids + residuals[:, :dimensions].astype(
                np.float64
            )
            error_angles = np.arccos(
                np.clip(
                    (unit_vectors * normalize_rows(reconstructed)).sum(axis=1), -1, 1
                )
            )
            max_angles = np.minimum(error_angles + math.acos(self.min_cosine), math.pi)
            thresholds = (
                np.linalg.norm(reconstructed, axis=1) * np.cos(max_angles)
                - _ESTIMATE_TOLERANCE
            )
            packed_codes = to_binary_array(
                codes.ravel(), np.arange(len(codes) + 1) * n_subspaces
            )
            rows = rows.append_column("home", list_ids).append_column("probes", probes)
            yield rows.append_column("codes", packed_codes).append_column(
                "bar", thresholds.astype(np.float32)
            )

    def estimates(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Estimate dot products of a list's encoded members with unit queries by table lookup."""
        queries = queries.astype(np.float32)
        lookup_tables = self.codebooks @ _split_into_subspaces(
            queries, self.codebooks.shape[2]
        ).transpose(0, 2, 1)
        dot_products = np.tile(queries @ self.centroids[list_id], (len(codes), 1))
        for table, subspace_codes in zip(lookup_tables, codes.T):
            dot_products += table[subspace_codes]
        return dot_products

    def _lists(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, pa.ListArray]:
        """Return each vector's assigned list and the lists that it probes."""
        distances = _relative_centroid_distances(unit_vectors, self.centroids)
        nearest_two = np.partition(distances, min(len(self.centroids) - 1, 1), axis=1)[
            :, :2
        ]
        is_probed = distances <= np.maximum(
            nearest_two[:, :1] + self.margin, nearest_two[:, -1:]
        )
        offsets = sizes_to_offsets(is_probed.sum(axis=1))
        list_ids = np.nonzero(is_probed)[1]
        probes = pa.ListArray.from_arrays(
            offsets.astype(np.int32), list_ids.astype(np.int32)
        )
        return distances.argmin(axis=1).astype(np.int32), probes


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    settings: QuantiserSettings = QuantiserSettings(),
) -> DataFrame:
    """Cluster ``(vec_id, embedding)`` rows into ``(vec_id, n_links, component_id, kept)``.

    Vectors match if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts a vector's direct matches, ``component_id`` is the minimum id in its
    connected component, and ``kept`` flags the row with that id. Identical vectors are deduplicated
    before the search and matches are counted per tile, so the pairs are never materialized.

    A vector matches nothing if it is null or zero, contains a null or non-finite value, or does not
    have the most common length. Rows sharing an id count once, with one valid vector chosen by
    hash. Rows with a null id and extra columns are ignored. Empty input returns no rows.
    """
    dimensions, _ = infer_dimensions(vectors)
    content_hash = F.when(is_valid_embedding(dimensions), hash128(F.col("embedding")))
    hashed = vectors.select(
        F.col("vec_id").cast("bigint"), "embedding", content_hash.alias("content")
    )
    grouped_by_id = hashed.filter(F.col("vec_id").isNotNull()).groupBy("vec_id")
    hash_per_id = checkpoint(grouped_by_id.agg(F.min("content").alias("content")))
    hash_counts = hash_per_id.groupBy("content").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("n")
    )
    embeddings = hashed.select("content", "embedding").dropDuplicates(["content"])
    distinct_df = checkpoint(hash_counts.join(embeddings, "content"))

    edges = checkpoint(
        _find_links(distinct_df.drop("content"), dimensions, min_cosine, settings)
    )
    n_links = F.col("n") - 1 + F.zeroifnull("n_near")
    min_id = F.coalesce("component_id", "id")
    clusters = (
        distinct_df.join(
            edges.groupBy("id").agg(F.sum("n_near").alias("n_near")), "id", "left"
        )
        .filter(n_links > 0)
        .join(connected_components(edges), "id", "left")
        .select("content", n_links.alias("n_links"), min_id.alias("least"))
    )
    component_id = F.coalesce("least", "vec_id")
    return (
        Lookup.of(clusters)
        .join_onto(hash_per_id, ["content"], "left")
        .select(
            "vec_id",
            F.zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
    )


def _find_links(
    distinct_df: DataFrame,
    dimensions: int,
    min_cosine: float,
    settings: QuantiserSettings,
) -> DataFrame:
    """Return each matched id's match count and minimum connected id (``other``) per tile."""
    schema = "id bigint, n_near bigint, other bigint"
    n_rows = distinct_df.count()
    if not n_rows:
        return distinct_df.sparkSession.createDataFrame([], schema)
    target_sample_size = (
        _ROWS_PER_CENTROID * max(math.isqrt(n_rows), _N_CODEWORDS)
        + _N_CALIBRATION_PAIRS
    )
    sample_size = max(
        min(target_sample_size, settings.sample_values // dimensions),
        _ROWS_PER_CENTROID,
    )
    sample_key = deterministic_uniform("id", F.lit(settings.seed))
    sample = (
        distinct_df.filter(sample_key < 2 * sample_size / n_rows)
        .orderBy(sample_key)
        .limit(sample_size)
    )
    unit_vectors = to_unit_matrix(
        sample.select("embedding").toArrow()["embedding"], dimensions
    )
    n_lists = min(math.isqrt(n_rows), sample_size // _ROWS_PER_CENTROID)
    quantiser = Quantiser.fit(unit_vectors, n_lists, min_cosine, settings)

    encoded_schema = f"{distinct_df.schema.toNullable().toDDL()}, {_ENCODED_SCHEMA}"
    encoded = checkpoint(distinct_df.mapInArrow(quantiser.encode, encoded_schema))
    list_sizes = dict(encoded.groupBy("home").count().collect())
    list_offsets = sizes_to_offsets(
        [list_sizes.get(list_id, 0) for list_id in range(n_lists)]
    )
    cell_by_list = long_array_literal(list_offsets[:-1] // settings.cell_rows)
    probed_cells = F.array_distinct(
        F.transform("probes", lambda list_id: F.get(cell_by_list, list_id))
    )
    probes_in_cell = F.filter(
        "probes", lambda list_id: F.get(cell_by_list, list_id) == F.col("cell")
    )
    queries = encoded.withColumn("cell", F.explode(probed_cells))
    return compare_in_tiles(
        encoded.withColumn("cell", F.get(cell_by_list, "home")),
        queries.select(
            "cell", "id", "n", "embedding", "home", probes_in_cell.alias("probes")
        ),
        lambda members, queries: _link_tile(quantiser, members, queries),
        schema,
        max_members=2 * settings.cell_rows,
        max_probes=2 * settings.cell_rows,
    )


def _link_tile(quantiser: Quantiser, members: pa.Table, queries: pa.Table) -> pa.Table:
    combined = pa.concat_tables(side.select(["id", "n"]) for side in (members, queries))
    ids, first_rows, nodes = np.unique(
        combined["id"].to_numpy(), return_index=True, return_inverse=True
    )
    n_copies = combined["n"].to_numpy()[first_rows]
    roots = np.arange(len(ids))
    n_matches = np.zeros(len(ids), np.int64)
    if members.num_rows and queries.num_rows:
        for member_rows, query_rows in _iter_matching_pairs(
            quantiser, members, queries
        ):
            left = nodes[member_rows]
            right = nodes[members.num_rows + query_rows]
            np.add.at(n_matches, left, n_copies[right])
            np.add.at(n_matches, right, n_copies[left])
            union_roots(roots, left, right)
    has_match = n_matches > 0
    return pa.table(
        {
            "id": ids[has_match],
            "n_near": n_matches[has_match],
            "other": ids[roots[has_match]],
        }
    )


def _iter_matching_pairs(
    quantiser: Quantiser, members: pa.Table, queries: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of matching (member, query) pairs.

    If both vectors probe each other's list, the pair is emitted only for the query with the lower
    id, so it is counted once.
    """
    n_lists, dimensions = quantiser.centroids.shape
    sides = members, queries
    member_vectors, query_vectors = (
        to_matrix(side["embedding"], dimensions) for side in sides
    )
    member_ids, query_ids = (side["id"].to_numpy() for side in sides)
    member_list_ids, query_list_ids = (side["home"].to_numpy() for side in sides)
    member_probes, query_probes = (side["probes"].combine_chunks() for side in sides)
    probe_rows, probed_list_ids = _entries(query_probes)
    codes = to_bytes(members["codes"].combine_chunks())[0].reshape(
        len(member_vectors), -1
    )
    thresholds = members["bar"].to_numpy()
    for list_id in np.unique(member_list_ids):
        member_rows = np.flatnonzero(member_list_ids == list_id)
        member_probe_mask = np.zeros((len(member_rows), n_lists), bool)
        member_probe_mask[_entries(member_probes.take(member_rows))] = True
        query_rows = probe_rows[probed_list_ids == list_id]
        for chunk_rows in iter_chunks(
            query_rows,
            _CHUNK_SIZE // max(len(member_rows), codes.shape[1] * _N_CODEWORDS),
        ):
            chunk_vectors = query_vectors[chunk_rows].astype(np.float64)
            estimates = quantiser.estimates(
                list_id, codes[member_rows], normalize_rows(chunk_vectors)
            )
            is_mutual = member_probe_mask[:, query_list_ids[chunk_rows]]
            should_emit = ~is_mutual | (
                query_ids[chunk_rows] < member_ids[member_rows, None]
            )
            is_candidate = should_emit & (estimates >= thresholds[member_rows, None])
            rows, columns = (
                np.flatnonzero(is_candidate.any(axis=axis)) for axis in (1, 0)
            )
            cosines = _cosine_similarities(
                member_vectors[member_rows[rows]].astype(np.float64),
                chunk_vectors[columns],
            )
            is_match = is_candidate[np.ix_(rows, columns)] & (
                cosines >= quantiser.min_cosine
            )
            match_rows, match_columns = np.nonzero(is_match)
            yield member_rows[rows[match_rows]], chunk_rows[columns[match_columns]]


def _entries(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a list array into parent row indices and values."""
    return lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _split_into_subspaces(vectors: np.ndarray, width: int) -> np.ndarray:
    """Zero-pad the vectors and reshape them to ``[subspace, row, coordinate]``."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % width)))
    return padded.reshape(len(vectors), -1, width).transpose(1, 0, 2)


def _relative_centroid_distances(
    vectors: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Return scores that rank the centroids by Euclidean distance from each vector."""
    return (centroids**2).sum(axis=1) / 2 - vectors @ centroids.T


def _nearest(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = iter_chunks(vectors, _CHUNK_SIZE // len(centroids))
    return np.concatenate(
        [
            _relative_centroid_distances(chunk, centroids).argmin(axis=1)
            for chunk in chunks
        ]
    )


def _fit_kmeans(shuffled_vectors: np.ndarray, k: int) -> np.ndarray:
    centroids = shuffled_vectors[:k].copy()
    for _ in range(_KMEANS_STEPS):
        labels = _nearest(shuffled_vectors, centroids)
        nonempty_clusters, counts = np.unique(labels, return_counts=True)
        sums = np.add.reduceat(
            shuffled_vectors[labels.argsort(kind="stable")],
            sizes_to_offsets(counts)[:-1],
        )
        centroids[nonempty_clusters] = sums / counts[:, None]
    return centroids


def _calibrate_margin(
    unit_vectors: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
    recall: float,
    rng: np.random.Generator,
) -> float:
    """Return the probe margin that achieves ``recall`` on synthetic pairs at ``min_cosine``.

    Each synthetic neighbour is generated by rotating a vector towards another sampled vector, so
    the perturbations follow the data distribution.
    """
    targets = np.roll(unit_vectors, 1, axis=0) + rng.normal(
        scale=1e-3, size=unit_vectors.shape
    )
    orthogonal = normalize_rows(
        targets - unit_vectors * (targets * unit_vectors).sum(axis=1, keepdims=True)
    )
    neighbours = min_cosine * unit_vectors + math.sqrt(1 - min_cosine**2) * orthogonal
    distances = _relative_centroid_distances(unit_vectors, centroids)
    neighbour_distances = _relative_centroid_distances(neighbours, centroids)

    def compute_required_margin(
        query_distances: np.ndarray, member_distances: np.ndarray
    ) -> np.ndarray:
        return query_distances[
            np.arange(len(query_distances)), member_distances.argmin(axis=1)
        ] - query_distances.min(axis=1)

    margins = np.minimum(
        compute_required_margin(distances, neighbour_distances),
        compute_required_margin(neighbour_distances, distances),
    )
    return float(np.quantile(margins, recall, method="higher"))
