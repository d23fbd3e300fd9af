"""Per-group ranking that avoids sorting an entire group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.scaling.materialize import checkpoint


def ascending_nulls_last(*columns: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for tie-breaking."""
    return [F.asc_nulls_last(column) for column in columns]


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task emits at most ``k`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(F.col("place") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group by the ``order_by`` columns, ascending with nulls last."""
    sort_key = F.struct(
        *(expr for name in order_by for expr in (F.isnull(name), F.col(name)))
    )
    values = F.struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(F.min_by(values, sort_key).alias("first"))
        .select(*keys, "first.*")
    )


def row_number_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    partitions: int,
) -> DataFrame:
    """Add a 1-based row number within each group as ``place``.

    Rows are range-partitioned and numbered within each partition, then offset by their group's
    row count in preceding partitions. ``df`` is scanned twice, once to sample the range boundaries.
    """
    partitioned = df.repartitionByRange(partitions, *keys, *order_by)
    checkpointed = checkpoint(partitioned.withColumn("_range", F.spark_partition_id()))
    preceding = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        checkpointed.groupBy(*keys, "_range")
        .count()
        .select(*keys, "_range", F.sum("count").over(preceding).alias("_shift"))
        .filter(F.col("_shift").isNotNull())
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order_by)
    )
    return (
        checkpointed.join(F.broadcast(offsets), [*keys, "_range"], "left")
        .withColumn("place", local_row_number + F.coalesce("_shift", F.lit(0)))
        .drop("_range", "_shift")
    )
