"""Pairwise distance matrices and quantiles, for when aggregate distances are not enough."""

from collections.abc import Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.functions.vectors import is_finite, is_valid_vector
from linernotes.kernels.arrow import (
    pairwise_cosine_distances,
    to_matrix,
    to_unit_matrix,
    normalize_rows,
)
from linernotes.scaling.blocks import VALUES_PER_TASK, apply_to_blocks
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup

DISTANCE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Side length of the square tile of the distance matrix that one call computes.
TILE_SIDE = 256

# Each band is summarized by this many evenly spaced quantiles, which include all its percentiles.
_POINTS_PER_BAND = 500

# Distances are merged at this precision, so a group's histogram has a bounded number of rows.
_HISTOGRAM_DECIMALS = 6


def compute_distance_matrix(
    vectors: DataFrame,
    keys: Sequence[str],
    id_column: str,
    dimensions: int,
    tile: int = TILE_SIDE,
) -> DataFrame:
    """Return ``key_a``, ``key_b`` and two distances for every ordered pair in each group.

    ``cosine_distance`` is 0 unless both vectors are valid and non-zero. ``unit_distance`` assumes
    unit length, and is null unless both are complete and finite. Rows are deduplicated by id.

    The output is quadratic in group size, so this is meant for inspecting selected groups;
    no other operator depends on it. Each matrix is split into independently computed tiles.
    """
    points = vectors.dropDuplicates([id_column]).select(
        *keys,
        F.col(id_column).alias("id"),
        F.when(is_finite("vector", dimensions), F.col("vector")).alias("vector"),
    )
    tiled = (
        _assign_bands(points, keys, tile)
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("n_bands") - 1)))
        .withColumns(
            {"low": F.least("band", "partner"), "high": F.greatest("band", "partner")}
        )
    )
    id_type = points.schema["id"].dataType.simpleString()
    return apply_to_blocks(
        tiled,
        [*keys, "low"],
        partial(_compute_symmetric_tiles, dimensions=dimensions),
        f"key_a {id_type}, key_b {id_type}, cosine_distance double, unit_distance double",
        part="high",
        min_tasks=tiled.count() * dimensions / VALUES_PER_TASK,
    ).drop("low")


def _assign_bands(points: DataFrame, keys: Sequence[str], band_size: int) -> DataFrame:
    """Hash each group by ``id`` into bands of about ``band_size`` rows; add ``band`` and ``n_bands``."""
    band_counts = points.groupBy(*keys).agg(
        F.ceil(F.count("*") / band_size).alias("n_bands")
    )
    joined = Lookup.of(band_counts.filter(F.col("n_bands") > 1)).join_onto(
        points, keys, "left"
    )
    return joined.fillna({"n_bands": 1}).withColumn(
        "band", F.pmod(F.xxhash64("id"), "n_bands")
    )


def _compute_symmetric_tiles(block: pa.Table, dimensions: int) -> pa.Table:
    """Compute distances within the block's single band, or across its two bands in both orders."""
    finite_mask = block["vector"].is_valid().to_numpy()
    raw_vectors = np.zeros((block.num_rows, dimensions))
    raw_vectors[finite_mask] = to_matrix(block["vector"], dimensions)
    unit_vectors = normalize_rows(raw_vectors)
    nonzero_mask = raw_vectors.any(axis=1)
    a, b = np.nonzero(block["partner"].to_numpy()[:, None] == block["band"].to_numpy())
    triu_idx = np.minimum(a, b), np.maximum(a, b)
    return pa.table(
        {
            "key_a": block["id"].take(a),
            "key_b": block["id"].take(b),
            "cosine_distance": pairwise_cosine_distances(unit_vectors, unit_vectors)[
                triu_idx
            ]
            * (nonzero_mask[a] & nonzero_mask[b]),
            "unit_distance": pa.array(
                pairwise_cosine_distances(raw_vectors, raw_vectors)[triu_idx],
                mask=~(finite_mask[a] & finite_mask[b]),
            ),
        }
    )


def compute_distance_quantiles(
    vectors: DataFrame,
    keys: Sequence[str],
    id_column: str,
    dimensions: int,
    quantiles: Mapping[str, float] = DISTANCE_QUANTILES,
    band_size: int = TILE_SIDE,
) -> DataFrame:
    """Return each group's exact count of valid vectors and estimated pairwise distance quantiles.

    Each group is hash-partitioned into bands, and the pairs within each band serve as a sample of
    all pairs, so every vector contributes at linear cost. Rows are deduplicated by id, and groups
    with fewer than two valid vectors are omitted.
    """
    valid_vectors = vectors.filter(
        is_valid_vector("vector", dimensions)
    ).dropDuplicates([id_column])
    points = checkpoint(
        valid_vectors.select(*keys, F.col(id_column).alias("id"), "vector")
    )
    summaries = apply_to_blocks(
        _assign_bands(points, keys, band_size),
        keys,
        partial(_summarize_band, dimensions=dimensions),
        "distance double, n_pairs bigint, n_vectors bigint",
        part="band",
        min_tasks=points.count() * dimensions / VALUES_PER_TASK,
    )
    histogram = summaries.groupBy(*keys, "distance").agg(
        F.sum("n_pairs").alias("n_pairs"), F.sum("n_vectors").alias("n_vectors")
    )
    group_window = Window.partitionBy(*keys)
    cumulative_pairs = F.sum("n_pairs").over(group_window.orderBy("distance"))
    cdf = histogram.withColumn(
        "share", F.try_divide(cumulative_pairs, F.sum("n_pairs").over(group_window))
    )
    estimates = (
        F.min(F.when(F.col("share") >= probability, F.col("distance"))).alias(name)
        for name, probability in quantiles.items()
    )
    per_group = cdf.groupBy(*keys).agg(F.sum("n_vectors").alias("n_usable"), *estimates)
    return per_group.filter(F.col("n_usable") >= 2)


def _summarize_band(band: pa.Table, dimensions: int) -> pa.Table:
    """Return a row with the vector count, then each distance bin's upper bound and pair count."""
    unit_vectors = to_unit_matrix(band["vector"], dimensions)
    distances = np.sort(
        pairwise_cosine_distances(unit_vectors, unit_vectors)[
            np.triu_indices(len(unit_vectors), 1)
        ]
    )
    scaled_ranks = np.arange(_POINTS_PER_BAND + 1) * len(distances)
    edges = np.unique(np.ceil(scaled_ranks / _POINTS_PER_BAND).astype(np.int64))
    upper_bounds = distances[edges[1:] - 1].round(_HISTOGRAM_DECIMALS)
    return pa.table(
        {
            "distance": np.r_[0, upper_bounds],
            "n_pairs": np.diff(edges, prepend=0),
            "n_vectors": np.where(edges == 0, len(unit_vectors), 0),
        }
    )
