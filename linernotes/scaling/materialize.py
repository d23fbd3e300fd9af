"""Helpers that materialize a DataFrame for reuse. All of them tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from linernotes.folders import new_scratch_path, ensure_shared_dir

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, StructType)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory, truncating its lineage."""
    ensure_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned(rows: DataFrame, partition_column: str) -> DataFrame:
    """Materialize as partitioned Parquet in the shared directory, to enable partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, f"by-{partition_column}")
    rows.write.partitionBy(partition_column).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(rows.columns)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block, preserving its partitioning and sort order.

    Write or checkpoint any result that is used after the block, or it will be recomputed.
    """
    if rows.storageLevel != StorageLevel.NONE:
        yield rows
        return
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def estimate_total_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates in-memory broadcast size from the row values."""
    sizes = (
        _estimate_value_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return F.coalesce(
        F.sum(sum(sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("bigint"))), F.lit(0)
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, (StringType, BinaryType)):
        content_bytes = F.octet_length(value)
    elif isinstance(data_type, StructType):
        content_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, _VARIABLE_WIDTH_TYPES
    ):
        content_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_value_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, ArrayType):
        content_bytes = F.array_size(value) * _FIELD_BYTES
    else:
        return F.lit(_FIELD_BYTES)
    return F.coalesce(content_bytes, F.lit(0)) + _FIELD_BYTES


def compute_content_fingerprint(rows: DataFrame) -> str:
    """Return a hexadecimal hash of the DataFrame's contents that is independent of row order."""
    hash_sum = rows.agg(F.sum(F.xxhash64(*rows.columns).cast("decimal(28)"))).first()[0]
    return f"{int(hash_sum or 0) % 2**64:016x}"
