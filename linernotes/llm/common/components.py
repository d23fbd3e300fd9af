"""Connected components, computed locally within a task or distributed over an edge DataFrame."""

from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place, so ``roots`` maps each node to the minimum of its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Compute ``(id, component_id)`` from edges ``(id, other)``, labeling by minimum reachable id.

    A component's minimum id has no output row. In each iteration, a node keeps only the edge to its
    smallest neighbor and moves its other edges to that neighbor, and every edge advances one hop
    (pointer jumping). Paths halve and the edge count never grows, until only star graphs remain.
    """
    edges = _orient_edges(input_edges, F.col("id"), F.col("other"), moved=F.lit(True))
    while not edges.filter("moved").isEmpty():
        parents = Lookup.of(edges.groupBy("id").agg(F.min("other").alias("least")))
        next_hops = replace(parents, rows=parents.rows.toDF("other", "beyond"))
        joined_df = next_hops.join_onto(
            parents.join_onto(edges, ["id"]), ["other"], "left"
        )
        is_reassigned = F.col("other") != F.col("least")
        edges = _orient_edges(
            joined_df,
            F.when(is_reassigned, F.col("least")).otherwise(F.col("id")),
            F.coalesce("beyond", "other"),
            moved=is_reassigned | F.col("beyond").isNotNull(),
        )
    return edges.select("id", F.col("other").alias("component_id"))


def _orient_edges(df: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Return distinct non-loop edges, directed from larger to smaller id, with a ``moved`` flag."""
    endpoints = F.greatest(src, dst).alias("id"), F.least(src, dst).alias("other")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    return checkpoint(edges.groupBy("id", "other").agg(F.max("moved").alias("moved")))
