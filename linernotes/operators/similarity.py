"""Exact cosine distance statistics for groups of vectors, in linear time.

Take a group of N rows, m of which have a unit vector u, and let S be the sum of those. The dot
product is linear, so every pairwise sum can be derived from S without a self-join:

    total distance of one row     m - u.S
    average over ordered pairs    (m*m - S.S) / (N * (N - 1))

A row without a valid vector is at distance 0 from everything: it counts in N, but is never ranked.
"""

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.functions.vectors import dot, round_distance, unit_cosine_distance
from linernotes.kernels.centers import find_centers_and_neighbors, iter_complete_groups
from linernotes.operators.vector_groups import ColocatedGroups, VectorGroups
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.ranking import (
    ascending_nulls_last,
    first_per_group,
    row_number_per_group,
    top_k_per_group,
)

N_NEIGHBOURS = 10

_CENTER_SCHEMA = (
    "unit array<double>, n_sentences bigint, avg_distance double, total_distance double"
)


def average_distance() -> Column:
    """Return the mean pairwise distance from a group's sums, or null if it has fewer than two rows."""
    n = F.col("n_sentences").cast("double")
    n_valid = F.col("n_usable").cast("double")
    total_distance = n_valid * n_valid - dot("direction", "direction")
    return round_distance(F.try_divide(total_distance, n * (n - 1)))


def average_distances(group_sums: DataFrame) -> DataFrame:
    """Add ``avg_distance`` to the group sums and drop their ``direction`` column."""
    return group_sums.withColumn("avg_distance", average_distance()).drop("direction")


def with_centrality(groups: VectorGroups) -> DataFrame:
    """Return the valid rows with their distance to the rest of their group. Reads the rows twice.

    Adds ``total_distance`` (unrounded), ``mean_distance`` (rounded), and the group's
    ``n_sentences`` and ``avg_distance``.
    """
    group_sums = groups.sums().withColumn("avg_distance", average_distance())
    total_distance = F.col("n_usable") - dot("unit", "direction")
    scored = (
        groups.join(group_sums)
        .withColumn("total_distance", total_distance)
        .drop("n_usable", "direction")
    )
    return scored.withColumn("mean_distance", round_distance(_mean_distance()))


def _mean_distance() -> Column:
    return F.try_divide("total_distance", F.col("n_sentences") - 1)


def _find_centers(groups: VectorGroups) -> DataFrame:
    return first_per_group(
        with_centrality(groups), groups.keys, ["mean_distance", *groups.ids]
    )


def _find_centers_within_partitions(groups: VectorGroups) -> DataFrame:
    keys = groups.keys
    ids = groups.ids
    dimensions = groups.dimensions
    schema = StructType(
        [*groups.rows.select(*keys, *ids).schema, *StructType.fromDDL(_CENTER_SCHEMA)]
    )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in iter_complete_groups(batches, keys):
            yield from find_centers_and_neighbors(
                rows, keys, ids, dimensions, 0
            ).select(schema.names).to_batches()

    center_rows = groups.rows.mapInArrow(process_partition, schema)
    return center_rows.withColumn("mean_distance", round_distance(_mean_distance()))


def centers(groups: VectorGroups | ColocatedGroups) -> DataFrame:
    """Return each group's medoid: the row with the lowest mean distance to the others."""
    if isinstance(groups, ColocatedGroups):
        small_group_centers = _find_centers_within_partitions(groups.small)
        if groups.large is None:
            return small_group_centers
        return small_group_centers.unionByName(
            centers(groups.large).select(small_group_centers.columns)
        )
    with groups.cached():
        return checkpoint(_find_centers(groups))


def rank_by_centrality(groups: VectorGroups) -> DataFrame:
    """Return each valid row's total and mean distance and its rank (``place``), most central first."""
    with groups.cached():
        total_distance = round_distance(F.col("total_distance")).alias("total_distance")
        scored = checkpoint(
            with_centrality(groups).select(
                *groups.keys, *groups.ids, total_distance, "mean_distance"
            )
        )
    order = ascending_nulls_last("mean_distance", *groups.ids)
    if groups.layout.splits_keys:
        return row_number_per_group(
            scored, groups.keys, order, groups.layout.partitions
        )
    rank = F.row_number().over(Window.partitionBy(*groups.keys).orderBy(*order))
    return scored.withColumn("place", rank.cast("bigint"))


def center_report(
    groups: VectorGroups, k: int = N_NEIGHBOURS, carry: Sequence[str] = ()
) -> DataFrame:
    """Return each group's centre (``place`` 0) and its ``k`` nearest neighbours (``place`` 1 to k).

    Each row has the group's size and average distance, the row's ids and ``carry`` columns, and
    its ``distance`` to the centre. Duplicates of the centre are ranked like any other row.
    """
    keys, row_id = groups.keys, F.struct(*groups.ids)
    output_columns = ["n_sentences", "avg_distance", *groups.ids, *carry]
    nearest_first = ascending_nulls_last("distance", *groups.ids)
    with groups.cached():
        center_rows = _find_centers(groups).withColumns(
            {"center": row_id, "center_unit": F.col("unit")}
        )
        center_lookup = center_rows.select(
            *keys, "n_sentences", "avg_distance", "center", "center_unit"
        )
        # When k is 0 only the centres are needed, which saves a pass over the rows.
        candidates = groups.join(center_lookup) if k else center_rows
        scored = candidates.select(
            *keys,
            *output_columns,
            (row_id == F.col("center")).alias("is_center"),
            unit_cosine_distance("unit", "center_unit").alias("distance"),
        )
        top_candidates = top_k_per_group(
            scored, [*keys, "is_center"], nearest_first, k + 1
        )
        center_first = (F.col("is_center") & (F.col("place") == 1)).desc()
        ranked = top_k_per_group(
            top_candidates, keys, [center_first, *nearest_first], k + 1
        )
        rank = (F.col("place") - 1).alias("place")
        return checkpoint(ranked.select(*keys, rank, *output_columns, "distance"))


def find_representative_reviews(
    groups: VectorGroups, review_id: Column, k: int = 3, min_sentences: int = 2
) -> DataFrame:
    """Return the ``k`` reviews in each group whose sentences are most central on average."""
    with groups.cached():
        scored = (
            with_centrality(groups)
            .groupBy(*groups.keys, review_id.alias("review_id"))
            .agg(
                F.count("*").alias("n_sentences"),
                round_distance(F.avg(_mean_distance())).alias("score"),
            )
            .filter(F.col("n_sentences") >= min_sentences)
        )
        top_reviews = top_k_per_group(
            scored, groups.keys, ascending_nulls_last("score", "review_id"), k
        )
        return checkpoint(
            top_reviews.select(
                *groups.keys, "place", "review_id", "n_sentences", "score"
            )
        )
