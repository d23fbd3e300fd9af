"""Distributed spherical k-means clustering, used to find recurring themes in a corpus."""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.keys import uniform_hash
from linernotes.functions.vectors import round_distance, vector_sum
from linernotes.kernels.arrow import to_lists, to_unit_matrix, normalize_rows
from linernotes.kernels.kmeans import (
    SAME_DIRECTION_TOLERANCE,
    refine_centroids,
    init_kmeans_plus_plus,
    sum_by_label,
)
from linernotes.scaling.materialize import checkpoint

logger = logging.getLogger(__name__)

# Each seeding pass samples _CANDIDATES_PER_CLUSTER * k candidate centroids.
_SEEDING_PASSES = 2
_CANDIDATES_PER_CLUSTER = 8
_SEEDING_STEPS = 20

# Training converges when at most this fraction of rows is closer to another cluster's centroid by
# more than the margin.
_MAX_UNCONVERGED_FRACTION = 0.01
_CONVERGENCE_MARGIN = 0.001


def cluster_vectors(
    vectors: DataFrame, id_column: str, dimensions: int, k: int, max_passes: int = 100
) -> DataFrame:
    """Return each row's 1-based cluster ``theme_no`` and cosine ``distance`` to the cluster mean.

    Produces ``k`` non-empty clusters, or one per distinct direction if there are fewer. Every
    ``vector`` must be non-zero. Each pass scans all rows and shuffles only ``k`` partial sums per
    task. Raises ``RuntimeError`` if training has not converged after ``max_passes``.
    """
    points = checkpoint(vectors.select(id_column, "vector"))
    centroids = cluster_means = _init_centroids(points, id_column, dimensions, k)
    if len(centroids):
        centroids, cluster_means = _fit_centroids(points, centroids, k, max_passes)

    @F.arrow_udf("theme_no int, distance double")
    def assign_cluster(column: pa.Array) -> pa.Array:
        unit_vectors = to_unit_matrix(column, dimensions)
        labels = (unit_vectors @ centroids.T).argmax(axis=1).astype(np.int32)
        distances = 1 - np.einsum("ij,ij->i", unit_vectors, cluster_means[labels])
        return pa.StructArray.from_arrays(
            [labels + 1, distances], ["theme_no", "distance"]
        )

    assignments = points.withColumn("label", assign_cluster("vector")).select(
        id_column, "label.*"
    )
    return assignments.withColumn("distance", round_distance(F.col("distance")))


def _init_centroids(
    points: DataFrame, id_column: str, dimensions: int, k: int
) -> np.ndarray:
    """Initialize centroids from all rows with scalable k-means++ (Bahmani et al., 2012).

    Each pass samples candidates, weighted by a row's distance to the nearest existing candidate.
    Rows are then summed by nearest candidate, and those sums are clustered on the driver.
    """
    candidates = np.empty((0, dimensions))
    for pass_no in range(_SEEDING_PASSES):
        weight = _distance_to_nearest(candidates) if len(candidates) else F.lit(1.0)
        sort_key = uniform_hash(id_column, F.lit(pass_no)) / F.greatest(
            weight, F.lit(SAME_DIRECTION_TOLERANCE)
        )
        sampled = (
            points.withColumn("turn", sort_key)
            .orderBy("turn")
            .limit(_CANDIDATES_PER_CLUSTER * k)
        )
        candidates = np.vstack(
            [candidates, to_unit_matrix(sampled.toArrow()["vector"], dimensions)]
        )
    if not len(candidates):
        return candidates
    sums = np.array(
        [
            row.direction
            for row in sorted(
                _aggregate_cluster_stats(points, candidates, None).collect()
            )
        ]
    )
    return refine_centroids(
        sums,
        init_kmeans_plus_plus(candidates, k, np.random.default_rng(0)),
        _SEEDING_STEPS,
    )


def _distance_to_nearest(candidates: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def min_distance(column: pa.Array) -> pa.Array:
        unit_vectors = to_unit_matrix(column, candidates.shape[1])
        return pa.array(1 - (unit_vectors @ candidates.T).max(axis=1))

    return min_distance("vector")


def _fit_centroids(
    points: DataFrame, centroids: np.ndarray, k: int, max_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids that define the final clusters, and those clusters' normalized means."""
    prev_centroids, n_passes = None, 0
    while True:
        clusters = _aggregate_cluster_stats(points, centroids, prev_centroids).collect()
        if prev_centroids is not None:
            n_passes += 1
            unconverged_fraction = sum(c.n_unsettled for c in clusters) / sum(
                c.n_rows for c in clusters
            )
            logger.info(
                "Pass %d leaves %.2f%% of the rows unsettled",
                n_passes,
                100 * unconverged_fraction,
            )
            if unconverged_fraction <= _MAX_UNCONVERGED_FRACTION:
                return prev_centroids, centroids
            if n_passes >= max_passes:
                raise RuntimeError(
                    f"{unconverged_fraction:.1%} of the rows are still unsettled."
                )
        active_centroids = centroids[[c.theme for c in clusters]]
        outlier = max(c.outlier for c in clusters)
        if len(active_centroids) < k and outlier.distance > SAME_DIRECTION_TOLERANCE:
            # Reseed an empty cluster with the row farthest from its centroid.
            prev_centroids = None
            centroids = np.vstack([active_centroids, outlier.unit])
        else:
            prev_centroids = active_centroids
            centroids = normalize_rows(np.array([c.direction for c in clusters]))


def _aggregate_cluster_stats(
    points: DataFrame, centroids: np.ndarray, prev_centroids: np.ndarray | None
) -> DataFrame:
    """Return each non-empty cluster's row count, unconverged count, vector sum and farthest row.

    A row is unconverged if its centroid is closer than its previous cluster's by more than
    ``_CONVERGENCE_MARGIN``.
    """
    dimensions = centroids.shape[1]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit_vectors = to_unit_matrix(batch["vector"], dimensions)
            scores = unit_vectors @ centroids.T
            labels = scores.argmax(axis=1)
            best_scores = scores.max(axis=1)
            prev_labels = (
                labels
                if prev_centroids is None
                else (unit_vectors @ prev_centroids.T).argmax(axis=1)
            )
            is_unconverged = (
                best_scores - scores[np.arange(len(unit_vectors)), prev_labels]
                > _CONVERGENCE_MARGIN
            )
            farthest_first = best_scores.argsort()
            cluster_ids, first_indices = np.unique(
                labels[farthest_first], return_index=True
            )
            yield pa.record_batch(
                {
                    "theme": cluster_ids,
                    "n_rows": np.bincount(labels)[cluster_ids],
                    "n_unsettled": np.bincount(labels, is_unconverged)[cluster_ids],
                    "direction": to_lists(
                        sum_by_label(unit_vectors, labels, len(centroids))[cluster_ids]
                    ),
                    "distance": 1 - best_scores[farthest_first[first_indices]],
                    "unit": to_lists(unit_vectors[farthest_first[first_indices]]),
                }
            )

    partial_stats = points.select("vector").mapInArrow(
        aggregate_batches,
        "theme bigint, n_rows bigint, n_unsettled double, direction array<double>, "
        "distance double, unit array<double>",
    )
    return partial_stats.groupBy("theme").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_unsettled").alias("n_unsettled"),
        vector_sum("direction", dimensions).alias("direction"),
        F.max(F.struct("distance", "unit")).alias("outlier"),
    )
