"""Exact nearest-neighbor search over the full corpus for a small set of class centers."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.kernels.arrow import (
    unique_id_indices,
    pairwise_cosine_distances,
    to_matrix,
    to_valid_unit_vectors,
)
from linernotes.operators.classes import get_largest_products
from linernotes.operators.similarity import N_NEIGHBOURS, centers
from linernotes.operators.vector_groups import group_stored_vectors
from linernotes.scaling.ranking import top_k_per_group
from linernotes.schema import CLASS_KEYS

_MATCH_SCHEMA = (
    "product_id string, sentiment string, center_key string, "
    "match_key string, match_product_id string, distance double"
)


def find_center_matches(
    vectors: DataFrame, dimensions: int, n_products: int = 10, k: int = N_NEIGHBOURS
) -> DataFrame:
    """For the largest products' class centers, find the ``k`` nearest sentences of other products.

    The centers (at most ``2 * n_products``) are collected and sent to every task, so the corpus is
    searched without a shuffle. Each batch emits only its local top ``k`` matches per center.
    """
    product_sizes = vectors.groupBy("product_id").agg(F.count_distinct("sentence_key"))
    top_product_vectors = vectors.filter(
        F.col("product_id").isin(get_largest_products(product_sizes, n_products))
    )
    centers_df = centers(group_stored_vectors(top_product_vectors, dimensions))
    queries = centers_df.select(
        *CLASS_KEYS, F.col("sentence_key").alias("center_key"), "unit"
    ).toArrow()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _top_matches_in_batch(batch, queries, dimensions, k).to_batches()

    corpus = vectors.select("sentence_key", "product_id", "vector").dropna(
        subset="product_id"
    )
    candidates = corpus.mapInArrow(search_partition, _MATCH_SCHEMA)
    return top_k_per_group(
        candidates.distinct(), CLASS_KEYS, ["distance", "match_key"], k
    ).select(
        *CLASS_KEYS, "place", "center_key", "match_key", "match_product_id", "distance"
    )


def _top_matches_in_batch(
    batch: pa.RecordBatch, queries: pa.Table, dimensions: int, k: int
) -> pa.Table:
    valid_idx, unit_vectors = to_valid_unit_vectors(batch["vector"], dimensions)
    unique_idx = unique_id_indices(batch["sentence_key"].take(valid_idx))
    sentence_keys, product_ids = (
        batch.select(["sentence_key", "product_id"]).take(valid_idx[unique_idx]).columns
    )
    distances = pairwise_cosine_distances(
        to_matrix(queries["unit"], dimensions), unit_vectors
    )[:, unique_idx]
    for query_distances, query_product_id in zip(distances, queries["product_id"]):
        query_distances[
            pc.equal(product_ids, query_product_id).to_numpy(zero_copy_only=False)
        ] = np.inf
    nearest_idx = distances.argsort(axis=1, kind="stable")[:, :k]
    query_idx, rank_idx = np.nonzero(
        np.isfinite(np.take_along_axis(distances, nearest_idx, axis=1))
    )
    match_idx = nearest_idx[query_idx, rank_idx]
    return (
        queries.drop_columns("unit")
        .take(query_idx)
        .append_column("match_key", sentence_keys.take(match_idx))
        .append_column("match_product_id", product_ids.take(match_idx))
        .append_column("distance", pa.array(distances[query_idx, match_idx]))
    )
