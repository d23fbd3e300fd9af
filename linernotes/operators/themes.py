"""Select diverse central sentences (picks) per group, and cluster sentences into themes.

Both algorithms are iterative. A group that fits in one block is processed by a single task after
one shuffle. Larger groups run the same steps together, as joins and aggregations over their shards.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.vectors import dot, round_distance, unit_cosine_distance
from linernotes.kernels.medoids import picks_of_block, themes_of_block
from linernotes.operators.similarity import with_centrality
from linernotes.operators.vector_groups import VectorGroups
from linernotes.scaling.blocks import VALUES_PER_TASK, apply_to_blocks
from linernotes.scaling.materialize import cached, checkpoint
from linernotes.scaling.ranking import first_per_group
from linernotes.scaling.skew import find_oversized_keys
from linernotes.settings import BLOCK_VECTORS

# Sentences closer than this cosine distance are treated as semantic duplicates.
MIN_PICK_DISTANCE = 0.5


@dataclass(frozen=True)
class ThemeFinder:
    """Finds picks and themes in a ``vector`` column grouped by ``keys``, deduplicating by id."""

    keys: Sequence[str]
    id_column: str
    dimensions: int
    min_distance: float = MIN_PICK_DISTANCE

    def diverse_picks(self, vectors: DataFrame, max_picks: int = 5) -> DataFrame:
        """Greedily pick each group's most central rows that are at least ``min_distance`` apart.

        Each pick has its ``pick_no``, id, ``centrality_place`` and ``nearest_pick_distance``.
        """
        params = {"min_distance": self.min_distance, "max_picks": max_picks}
        return self._by_size(
            vectors,
            partial(picks_of_block, dimensions=self.dimensions, **params),
            partial(_find_picks_sharded, **params),
            "pick_no int, id {id}, centrality_place bigint, nearest_pick_distance double",
        )

    def themes(
        self, vectors: DataFrame, max_themes: int = 3, max_moves: int = 10
    ) -> DataFrame:
        """Assign each valid row a ``theme_no``, the theme's ``center_key`` and its ``distance`` to it.

        Runs k-medoids seeded with the group's first picks: rows are assigned to their nearest centre
        and each centre is updated to its theme's medoid, until convergence or ``max_moves`` iterations.
        """
        params = dict(
            min_distance=self.min_distance, max_themes=max_themes, max_moves=max_moves
        )
        return self._by_size(
            vectors,
            partial(themes_of_block, dimensions=self.dimensions, **params),
            partial(_find_themes_sharded, **params),
            "id {id}, theme_no int, center_key {id}, distance double",
        )

    def _by_size(
        self,
        vectors: DataFrame,
        block_func: Callable[[pa.Table], pa.Table],
        sharded_func: Callable[[VectorGroups], DataFrame],
        schema: str,
    ) -> DataFrame:
        rows = vectors.select(*self.keys, F.col(self.id_column).alias("id"), "vector")
        schema = schema.format(id=rows.schema["id"].dataType.simpleString())
        block_size = BLOCK_VECTORS.get(rows.sparkSession)
        large_keys, n_rows = find_oversized_keys(
            rows.groupBy(*self.keys).count(), F.col("count"), block_size
        )
        small_group_rows = (
            rows
            if large_keys.is_empty
            else large_keys.join_onto(rows, self.keys, "anti")
        )
        min_tasks = n_rows * self.dimensions / VALUES_PER_TASK
        result = apply_to_blocks(
            small_group_rows, self.keys, block_func, schema, min_tasks=min_tasks
        )
        if not large_keys.is_empty:
            large_group_rows = large_keys.join_onto(rows, self.keys, "semi")
            groups = VectorGroups.of_distinct(
                large_group_rows, self.keys, ["id"], self.dimensions
            )
            with groups.cached():
                result = result.unionByName(sharded_func(groups).select(result.columns))
        return result.withColumnRenamed("id", self.id_column)


def _prepare_candidates(groups: VectorGroups) -> VectorGroups:
    """Return the valid rows with ``mean_distance`` and a null ``gap`` (distance to the nearest pick)."""
    null_gap = F.lit(None).cast("double").alias("gap")
    scored = with_centrality(groups).select(
        *groups.rows.columns, "mean_distance", null_gap
    )
    return groups.with_rows(scored)


def _select_diverse_picks(
    candidates: VectorGroups, min_distance: float, limit: int
) -> DataFrame:
    """Return the picked rows with their ``pick_no``. Each pick filters the candidates for the next."""
    keys = candidates.keys
    eligible = candidates
    picks = []
    with ExitStack() as cache_stack:
        while True:
            best = checkpoint(
                first_per_group(eligible.rows, keys, ["mean_distance", "id"])
            )
            picks.append(best.withColumn("pick_no", F.lit(len(picks) + 1)))
            if len(picks) >= limit or best.isEmpty():
                return reduce(DataFrame.unionByName, picks)
            remaining = (
                eligible.join(best.select(*keys, F.struct("id", "unit").alias("pick")))
                .filter(F.col("id") != F.col("pick.id"))
                .withColumn(
                    "gap", F.least("gap", unit_cosine_distance("unit", "pick.unit"))
                )
                .drop("pick")
            )
            cache_stack.enter_context(cached(remaining))
            eligible = candidates.with_rows(
                remaining.filter(F.col("gap") >= min_distance)
            )


def _find_picks_sharded(
    groups: VectorGroups, min_distance: float, max_picks: int
) -> DataFrame:
    """Select picks and rank each by counting the rows at least as central, which avoids a sort."""
    sort_key = F.struct("mean_distance", "id")
    with _prepare_candidates(groups).cached() as candidates:
        picks = _select_diverse_picks(candidates, min_distance, max_picks).select(
            *groups.keys,
            "pick_no",
            sort_key.alias("mark"),
            F.col("gap").alias("nearest_pick_distance"),
        )
        rank = F.count_if(sort_key <= F.col("mark")).alias("centrality_place")
        ranked_picks = candidates.join(picks).groupBy(picks.columns).agg(rank)
        return checkpoint(ranked_picks.withColumn("id", F.col("mark.id")))


def _find_themes_sharded(
    groups: VectorGroups, min_distance: float, max_themes: int, max_moves: int
) -> DataFrame:
    theme_keys = [*groups.keys, "theme_no"]
    with _prepare_candidates(groups).cached() as candidates:
        picks = _select_diverse_picks(candidates, min_distance, max_themes)
    centers = picks.withColumnRenamed("pick_no", "theme_no").select(
        *theme_keys, "id", "unit"
    )
    for _ in range(max_moves):
        with _assign_themes(groups, centers, max_themes).cached() as assigned:
            medoids = checkpoint(_find_medoids(assigned).select(centers.columns))
            if medoids.join(centers, [*theme_keys, "id"], "anti").isEmpty():
                return checkpoint(assigned.rows.drop("unit"))
        centers = medoids.unionByName(centers.join(medoids, theme_keys, "anti"))
    return checkpoint(_assign_themes(groups, centers, max_themes).rows.drop("unit"))


def _collect_theme_map(
    per_theme: DataFrame, keys: Sequence[str], *columns: str
) -> DataFrame:
    """Return one row per group, with a small ``themes`` map from theme number to ``columns``."""
    entries = F.collect_list(F.struct("theme_no", F.struct(*columns)))
    return per_theme.groupBy(*keys).agg(F.map_from_entries(entries).alias("themes"))


def _assign_themes(
    groups: VectorGroups, centers: DataFrame, max_themes: int
) -> VectorGroups:
    def build_candidate(theme_no: int) -> Column:
        center_key = F.expr(f"themes[{theme_no}].id")
        candidate = F.struct(
            unit_cosine_distance("unit", f"themes[{theme_no}].unit").alias("distance"),
            F.lit(theme_no).alias("theme_no"),
            center_key.alias("center_key"),
        )
        return F.when(center_key.isNotNull(), candidate)

    nearest = F.array_min(F.array(*map(build_candidate, range(1, max_themes + 1))))
    joined = groups.join(_collect_theme_map(centers, groups.keys, "id", "unit"))
    assigned = joined.withColumn("nearest", nearest).select(
        *groups.rows.columns, "nearest.*"
    )
    return groups.with_rows(assigned)


def _find_medoids(assigned: VectorGroups) -> DataFrame:
    theme_keys = [*assigned.keys, "theme_no"]
    theme_sums = _collect_theme_map(
        assigned.sums("theme_no"), assigned.keys, "n_usable", "direction"
    )
    mean_distance = 1 - dot("unit", "themes[theme_no].direction") / F.expr(
        "themes[theme_no].n_usable"
    )
    scored = assigned.join(theme_sums).select(
        *theme_keys, "id", "unit", round_distance(mean_distance).alias("mean_distance")
    )
    return first_per_group(scored, theme_keys, ["mean_distance", "id"])
