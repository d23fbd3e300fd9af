"""k-nearest-neighbour search within each group, without an all-pairs comparison.

A group larger than one block is recursively partitioned by k-means into a tree whose leaf cells
each fit a block. Each vector first searches its own leaf (``home``), and its k-th nearest neighbour
there sets its search radius (``reach``). It then probes only the cells whose boundary lies within
that radius, which makes the search exact. Approximate search shrinks the radius by a factor
calibrated on a pilot sample to meet the target recall.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.functions.keys import uniform_hash
from linernotes.functions.vectors import round_distance
from linernotes.kernels.cells import choose_children, fit_children, nearest_members
from linernotes.kernels.kmeans import SAME_DIRECTION_TOLERANCE
from linernotes.scaling.blocks import VALUES_PER_TASK, apply_to_blocks, group_by_block
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.ranking import top_k_per_group
from linernotes.scaling.skew import Lookup, find_oversized_keys
from linernotes.settings import BLOCK_VECTORS

_PILOT_SAMPLES_PER_GROUP = 300

# A vector is identified by its group key (serialized as the root cell's name) and its id.
_VECTOR_KEYS = ["root", "id"]


def find_nearest_neighbours(
    vectors: DataFrame,
    keys: Sequence[str],
    id_column: str,
    dimensions: int,
    k: int,
    recall: float = 1.0,
) -> DataFrame:
    """Return each row's ``k`` nearest neighbours as ``place``, ``neighbour`` and ``distance``.

    Ids must be unique within a group, and every ``vector`` must be finite and non-zero. With
    ``recall`` below 1, about that fraction of each group's results are true nearest neighbours.
    The reported cosine distances are always exact.
    """
    group_key = F.struct(F.lit(0).alias("_"), *keys)
    points = vectors.select(
        F.to_json(group_key).alias("root"), F.col(id_column).alias("id"), "vector"
    )
    neighbours = _CellTree.grow(points, dimensions, k).search(recall)
    group_type = vectors.select(group_key).schema[0].dataType
    return neighbours.withColumn("group", F.from_json("root", group_type)).select(
        *(F.col("group")[key].alias(key) for key in keys),
        F.col("id").alias(id_column),
        "place",
        "neighbour",
        round_distance(F.col("distance")).alias("distance"),
    )


@dataclass(frozen=True)
class _TreeLevel:
    """The cells split at one tree depth, with their ``count`` and their children's centroids."""

    cells: Lookup
    centroids: DataFrame
    min_tasks: float

    def descend(self, rows: DataFrame, dimensions: int) -> DataFrame:
        """Route each row to the child cells that are nearest or within its search radius."""
        hashed_rows = rows.withColumn("lot", F.xxhash64("id", "cell"))
        route = partial(choose_children, dimensions=dimensions)
        return _cogroup_by_cell(
            hashed_rows, self.centroids, route, rows.schema, self.min_tasks
        )


@dataclass(frozen=True)
class _CellTree:
    """A k-means tree with at most one block per leaf. Cells are named by their path from the root."""

    members: DataFrame
    levels: tuple[_TreeLevel, ...]
    dimensions: int
    k: int
    min_tasks: float

    @classmethod
    def grow(cls, points: DataFrame, dimensions: int, k: int) -> "_CellTree":
        """Build the tree level by level, splitting all oversized cells until none remain."""
        block_size = BLOCK_VECTORS.get(points.sparkSession)
        pending = checkpoint(_assign_root_cell(points, reach=F.lit(0.0)))
        members, levels = pending.limit(0), []
        while True:
            oversized, n_rows = find_oversized_keys(
                pending.groupBy("cell").count(), F.col("count"), block_size
            )
            min_tasks = n_rows * dimensions / VALUES_PER_TASK
            if oversized.is_empty:
                root_min_tasks = levels[0].min_tasks if levels else min_tasks
                return cls(
                    members.unionByName(pending),
                    tuple(levels),
                    dimensions,
                    k,
                    root_min_tasks,
                )
            members = members.unionByName(
                oversized.join_onto(pending, ["cell"], "anti")
            )
            rows_to_split = oversized.join_onto(pending, ["cell"])
            centroids = apply_to_blocks(
                rows_to_split.filter(
                    uniform_hash("cell", "id") <= block_size / F.col("count")
                ),
                ["cell"],
                partial(fit_children, block=block_size, dimensions=dimensions, k=k),
                "child bigint, vector array<double>",
                min_tasks=min_tasks,
            )
            levels.append(_TreeLevel(oversized, checkpoint(centroids), min_tasks))
            pending = checkpoint(
                levels[-1].descend(rows_to_split.drop("count"), dimensions)
            )

    def search(self, recall: float) -> DataFrame:
        """Return each member's ``k`` nearest neighbours as (root, id, place, neighbour, distance)."""
        find_nearest = self._nearest
        home_results = apply_to_blocks(
            self.members,
            ["cell"],
            lambda cell: find_nearest(cell, cell),
            self._result_schema,
            min_tasks=self.min_tasks,
        ).drop("cell")
        if not self.levels:
            return home_results
        home_results = checkpoint(home_results)
        queries = checkpoint(self._travellers(home_results))
        if recall < 1:
            queries = self._shorten_reach(queries, home_results, recall)
        return self._improve(home_results, queries)

    @property
    def _nearest(self) -> Callable[[pa.Table, pa.Table], pa.Table]:
        return partial(nearest_members, dimensions=self.dimensions, k=self.k)

    @property
    def _result_schema(self) -> str:
        id_type = self.members.schema["id"].dataType.simpleString()
        return f"root string, id {id_type}, gap double, place int, neighbour {id_type}, distance double"

    def _travellers(self, home_results: DataFrame) -> DataFrame:
        """Return the members that may have closer neighbours outside their home cell.

        Each is reassigned to the root cell and given its search radius.
        """
        kth_distances = home_results.filter(F.col("place") == self.k).select(
            *_VECTOR_KEYS, "distance"
        )
        queries = (
            self.members.filter(F.col("cell") != F.col("root"))
            .withColumn("home", F.col("cell"))
            .join(kth_distances, _VECTOR_KEYS, "left")
            .fillna({"distance": math.inf})
            .filter(F.col("distance") > SAME_DIRECTION_TOLERANCE)
        )
        return _assign_root_cell(queries, reach=F.sqrt(2 * F.col("distance"))).drop(
            "distance"
        )

    def _shorten_reach(
        self, queries: DataFrame, home_results: DataFrame, recall: float
    ) -> DataFrame:
        """Scale each search radius by the fraction that achieves ``recall`` on a pilot sample."""
        radii = queries.select(*_VECTOR_KEYS, F.col("reach").alias("full_reach"))
        sampled = top_k_per_group(
            radii, ["root"], [F.xxhash64("id")], _PILOT_SAMPLES_PER_GROUP
        )
        pilot_sample = Lookup.of(sampled.drop("place"))
        ground_truth = self._improve(
            pilot_sample.join_onto(home_results, _VECTOR_KEYS, "semi"),
            checkpoint(pilot_sample.join_onto(queries, _VECTOR_KEYS, "semi")),
        )
        fraction = F.percentile(F.col("gap") / F.col("full_reach"), recall).alias(
            "fraction"
        )
        fractions = Lookup.of(
            pilot_sample.join_onto(ground_truth, _VECTOR_KEYS)
            .groupBy("root")
            .agg(fraction)
        )
        # A vector with fewer than k neighbours in its home cell keeps its infinite radius.
        reach = F.nanvl(F.col("reach") * F.col("fraction"), "reach")
        scaled = fractions.join_onto(queries, ["root"]).withColumn("reach", reach)
        return scaled.filter(F.col("reach") > 0).drop("fraction")

    def _improve(self, home_results: DataFrame, queries: DataFrame) -> DataFrame:
        """Probe other cells for each query, merge with the home results and keep the top ``k``."""
        for level in self.levels:
            at_leaf = level.cells.join_onto(queries, ["cell"], "anti")
            to_route = level.cells.join_onto(queries, ["cell"], "semi")
            routed = level.descend(to_route, self.dimensions).filter(
                F.col("cell") != F.col("home")
            )
            queries = checkpoint(at_leaf.unionByName(routed))
        probe_results = _cogroup_by_cell(
            queries, self.members, self._nearest, self._result_schema, self.min_tasks
        )
        order = [round_distance(F.col("distance")), "gap", "neighbour"]
        return top_k_per_group(
            home_results.unionByName(probe_results), _VECTOR_KEYS, order, self.k
        )


def _assign_root_cell(points: DataFrame, reach: Column) -> DataFrame:
    return points.withColumns(
        {"reach": reach, "cell": F.col("root"), "gap": F.lit(0.0)}
    )


def _cogroup_by_cell(
    rows: DataFrame,
    reference_rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    min_tasks: float,
) -> DataFrame:
    """Apply ``func`` to each block-sized chunk of a cell's rows and that cell's reference rows."""
    n_chunks = F.ceil(F.count("*") / BLOCK_VECTORS.get(rows.sparkSession)).alias(
        "n_chunks"
    )
    chunk_counts = Lookup.of(rows.groupBy("cell").agg(n_chunks))
    columns = rows.columns

    def group_by_chunk(df: DataFrame, chunk: Column) -> GroupedData:
        chunked = chunk_counts.join_onto(df, ["cell"]).withColumn("chunk", chunk)
        return group_by_block(chunked, ["cell"], "chunk", min_tasks)

    salted = group_by_chunk(rows, F.pmod(F.xxhash64("id"), "n_chunks"))
    replicated = group_by_chunk(
        reference_rows, F.explode(F.sequence(F.lit(0), F.col("n_chunks") - 1))
    )
    return salted.cogroup(replicated).applyInArrow(
        lambda left, right: func(left.select(columns), right), schema
    )
