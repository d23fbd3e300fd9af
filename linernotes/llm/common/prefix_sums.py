"""Skew-tolerant prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linernotes.scaling.materialize import checkpoint


def with_offsets(
    df: DataFrame, key: str, order_by: Sequence[str], size_col: str
) -> DataFrame:
    """Add ``offset``: the sum of ``size_col`` over preceding rows with the same non-null key.

    Rows are range-partitioned and summed per partition, so a hot key is spread over many tasks.
    Only a partition's first key can continue from earlier partitions, so at most one base offset
    per partition is broadcast.
    """
    partitioned_df = df.repartitionByRange(key, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    checkpointed_df = checkpoint(partitioned_df)
    preceding = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(key).orderBy("_range").rowsBetween(*preceding)
    )
    preceding_rows = (
        Window.partitionBy(key, "_range").orderBy(*order_by).rowsBetween(*preceding)
    )
    base_offsets = (
        checkpointed_df.groupBy(key, "_range")
        .agg(F.sum(size_col).alias("_total"))
        .select(
            key, "_range", F.sum("_total").over(preceding_partitions).alias("_shift")
        )
        .filter(F.col("_shift").isNotNull())
    )
    offset = F.zeroifnull(F.sum(size_col).over(preceding_rows)) + F.zeroifnull("_shift")
    joined_df = checkpointed_df.join(F.broadcast(base_offsets), [key, "_range"], "left")
    return joined_df.select(*df.columns, offset.alias("offset"))
