"""Apply NumPy functions to blocks of rows. The caller is responsible for bounding block size."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linernotes.scaling.skew import MAX_PARTITIONS

# About 128 MB of vectors.
VALUES_PER_TASK = 16_000_000


def apply_to_blocks(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
    part: str | None = None,
    min_tasks: float = 0,
) -> DataFrame:
    """Apply ``func`` to each ``group_by_block`` group, prepending the key columns to ``schema``."""
    key_columns = list(keys)

    def apply_with_keys(block: pa.Table) -> pa.Table:
        result = func(block)
        for position, name in enumerate(key_columns):
            result = result.add_column(
                position, name, pa.repeat(block[name][0], result.num_rows)
            )
        return result

    fields = [*(df.schema[name] for name in key_columns), *StructType.fromDDL(schema)]
    return group_by_block(df, key_columns, part, min_tasks).applyInArrow(
        apply_with_keys, StructType(fields)
    )


def group_by_block(
    df: DataFrame, keys: Sequence[str], part: str | None = None, min_tasks: float = 0
) -> GroupedData:
    """Group rows by key and, for split keys, by the zero-based ``part`` column.

    A key's parts are assigned round-robin to consecutive tasks. The caller supplies ``min_tasks``
    because Spark would coalesce partitions by byte size, a poor proxy for matrix computation cost.
    """
    n_tasks = get_task_count(df.sparkSession, min_tasks)
    part_columns = [part] if part else []
    offset_hash = sum(map(F.col, part_columns), F.hash(F.lit(0), *keys).cast("bigint"))
    assigned = df.withColumn("_task", F.pmod(offset_hash, F.lit(n_tasks)).cast("int"))
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup share lineage.
    realiased = assigned.toDF(*assigned.columns)
    return realiased.repartitionById(n_tasks, "_task").groupBy(
        "_task", *keys, *part_columns
    )


def get_task_count(spark: SparkSession, min_tasks: float = 0) -> int:
    """Return the maximum of ``min_tasks`` (capped), the shuffle partition count and the core count."""
    required_tasks = min(math.ceil(min_tasks), MAX_PARTITIONS)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        required_tasks, shuffle_partitions, spark.sparkContext.defaultParallelism
    )
