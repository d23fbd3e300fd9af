"""Skew-aware cogrouping of an index's cell members with the rows that probe those cells."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from linernotes.scaling.blocks import get_task_count
from linernotes.scaling.skew import find_oversized_keys

_TILE_COLUMNS = ("cell", "member_part", "probe_part")
_TILES_PER_TASK = 4


def compare_in_tiles(
    members: DataFrame,
    probes: DataFrame,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
    max_members: int,
    max_probes: int,
) -> DataFrame:
    """Apply ``compare`` per tile, covering each member-probe pair in a ``cell`` exactly once.

    A cell that is oversized on either side is split by ``id`` hash into a grid of tiles, which are
    spread across tasks. No rows are dropped, and the task count scales with the tile count. Either
    table passed to ``compare`` may be empty.
    """
    tagged_df = members.select("cell", F.lit(True).alias("is_member")).union(
        probes.select("cell", F.lit(False))
    )
    split_counts = tagged_df.groupBy("cell").agg(
        F.ceil(F.count_if("is_member") / max_members).alias("member_parts"),
        F.ceil(F.count_if(~F.col("is_member")) / max_probes).alias("probe_parts"),
    )
    oversized_cells, n_tiles = find_oversized_keys(
        split_counts, _split_count("member_part") * _split_count("probe_part"), 1
    )
    n_tasks = get_task_count(members.sparkSession, n_tiles / _TILES_PER_TASK)

    def group_by_tile(df: DataFrame, salt_col: str, replica_col: str) -> GroupedData:
        salted_df = oversized_cells.join_onto(df, ["cell"], "left").select(
            *df.columns,
            F.pmod(F.xxhash64("id"), _split_count(salt_col)).alias(salt_col),
            F.explode(F.sequence(F.lit(0), _split_count(replica_col) - 1)).alias(
                replica_col
            ),
        )
        return (
            salted_df.toDF(*salted_df.columns)
            .repartition(n_tasks, *_TILE_COLUMNS)
            .groupBy(*_TILE_COLUMNS)
        )

    member_tiles = group_by_tile(members, "member_part", "probe_part")
    probe_tiles = group_by_tile(probes, "probe_part", "member_part")
    return member_tiles.cogroup(probe_tiles).applyInArrow(compare, schema)


def _split_count(part_col: str) -> Column:
    return F.greatest(f"{part_col}s", F.lit(1))
