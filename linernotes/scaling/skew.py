"""Skew-aware partitioning and joins for data with hot keys."""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.scaling.materialize import checkpoint, estimate_total_bytes
from linernotes.settings import BROADCAST_BYTES, MIN_SHARD_ROWS, SPREAD_BYTES

# Above this limit partitions grow instead: tracking shuffle blocks would cost more than spilling.
MAX_PARTITIONS = 100_000

# A key with less than this fraction of the rows is smaller than an average partition and is never
# split. This bounds the list of hot keys sent to every task.
_MIN_SPLIT_SHARE = 1 / MAX_PARTITIONS

# Keys are hash-partitioned, so shards must be much smaller than a partition to balance the load.
_SHARDS_PER_PARTITION = 16


@dataclass(frozen=True)
class ShardLayout:
    """A partitioning by key that salts each hot key into shards in proportion to its row count.

    Other keys have one shard, so their rows stay co-located and benefit from map-side aggregation.
    ``n_shards`` is an expression over the key columns, valid on any DataFrame that has them.
    """

    keys: tuple[str, ...]
    n_keys: int
    partitions: int
    n_shards: Column
    splits_keys: bool
    shard_column: str = "_shard"

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        rows_per_task: int = 500_000,
        weight: str | None = None,
    ) -> "ShardLayout":
        """Build a layout by detecting hot keys in one pass over the key columns.

        For pre-aggregated input, ``weight`` names the column that holds the row counts.
        """
        spark = df.sparkSession
        min_rows = MIN_SHARD_ROWS.get(spark)
        key_hash = F.xxhash64(*keys)
        n_rows = F.col("n_rows")
        key_counts = df.groupBy(key_hash.alias("key_hash")).agg(
            (F.sum(weight) if weight else F.count("*")).alias("n_rows")
        )
        split_threshold = key_counts.agg(F.sum(n_rows) * _MIN_SPLIT_SHARE).scalar()
        hot_key_entry = F.when(
            (n_rows > min_rows) & (n_rows >= split_threshold),
            F.struct("key_hash", n_rows),
        )
        n_keys, total_rows, max_key_rows, hot_keys = (
            key_counts.withColumn("entry", hot_key_entry)
            .agg(F.count("*"), F.sum(n_rows), F.max(n_rows), F.collect_list("entry"))
            .fillna(0)
            .first()
        )
        cores = spark.sparkContext.defaultParallelism
        task_waves = math.ceil(min(total_rows / rows_per_task, MAX_PARTITIONS) / cores)
        partitions = cores * max(task_waves, 1)
        rows_per_shard = max(
            min_rows, total_rows / (partitions * _SHARDS_PER_PARTITION)
        )
        n_shards = F.least(
            _shard_counts(key_hash, dict(hot_keys), rows_per_shard), F.lit(partitions)
        )
        return cls(
            tuple(keys),
            n_keys,
            partitions,
            n_shards,
            splits_keys=max_key_rows > rows_per_shard,
        )

    @property
    def columns(self) -> list[str]:
        """The partitioning columns of the DataFrames returned by ``scatter``."""
        return [*self.keys, self.shard_column] if self.splits_keys else list(self.keys)

    def scatter(self, df: DataFrame, salt: Column) -> DataFrame:
        """Repartition ``df`` into this layout. The integer ``salt`` selects one of a key's shards."""
        return self._place(df, F.pmod(salt, self.n_shards))

    def join(
        self, sharded_df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join a table with few rows per key onto ``sharded_df`` without reshuffling the latter."""
        if self.splits_keys:
            replicated = lookup_df.withColumn(
                "_copy", F.explode(F.sequence(F.lit(0), self.n_shards - 1))
            )
            lookup_df = self._place(replicated, F.col("_copy")).drop("_copy")
        return sharded_df.join(lookup_df.hint("merge"), self.columns, how)

    def _place(self, df: DataFrame, shard_index: Column) -> DataFrame:
        """Assign a key's shards to consecutive partitions, using the partition ID as the shard ID."""
        if not self.splits_keys:
            return df.repartition(self.partitions, *self.keys)
        partition_id = F.pmod(
            F.hash(*self.keys).cast("bigint") + shard_index, F.lit(self.partitions)
        )
        sharded_df = df.withColumn(self.shard_column, partition_id.cast("int"))
        return sharded_df.repartitionById(self.partitions, self.shard_column)


def _shard_counts(
    key_hash: Column, row_counts: dict[int, int], rows_per_shard: float
) -> Column:
    """Return each key's shard count, rounded up to a power of two to limit the CASE branches."""
    hashes_by_shard_count = defaultdict(list)
    for hash_value, n_rows in row_counts.items():
        if n_rows > rows_per_shard:
            hashes_by_shard_count[
                2 ** math.ceil(math.log2(n_rows / rows_per_shard))
            ].append(hash_value)
    branches = (
        F.when(key_hash.isin(hashes), n_shards)
        for n_shards, hashes in hashes_by_shard_count.items()
    )
    return F.coalesce(*branches, F.lit(1))


@dataclass(frozen=True)
class Lookup:
    """A lookup table of known size with few rows per key, for joining onto a large, skewed table.

    Uses a broadcast join if it is small enough, and otherwise a salted shuffle join that splits the
    large side's hot keys. If that side's ``n_rows`` per key are already known, pass them as
    ``key_counts`` to avoid recounting.
    """

    rows: DataFrame
    n_bytes: int
    key_counts: DataFrame | None = None

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Create a lookup by checkpointing ``df`` and estimating its size."""
        return cls.of_stored(checkpoint(df))

    @classmethod
    def of_stored(cls, df: DataFrame) -> "Lookup":
        """Create a lookup without checkpointing, for a DataFrame that is cheap to rescan."""
        return cls(df, df.agg(estimate_total_bytes(df)).first()[0])

    @property
    def is_empty(self) -> bool:
        """Whether the lookup table has no rows."""
        return self.n_bytes == 0

    @property
    def fits_broadcast(self) -> bool:
        """Whether the lookup table is within the broadcast threshold."""
        return self.n_bytes <= BROADCAST_BYTES.get(self.rows.sparkSession)

    def join_onto(
        self, df: DataFrame, keys: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join with ``df`` as the left side. Supports inner, left, semi and anti joins."""
        if self.fits_broadcast:
            return df.join(F.broadcast(self.rows), list(keys), how)
        if self.key_counts is None:
            layout = ShardLayout.measure(df, keys)
        else:
            layout = ShardLayout.measure(self.key_counts, keys, weight="n_rows")
        layout = replace(layout, shard_column="_salt")
        # Salting by source partition also spreads duplicate rows, and is stable across task retries.
        sharded_df = layout.scatter(df, F.spark_partition_id())
        return layout.join(sharded_df, self.rows, how).drop("_salt")


def find_oversized_keys(
    key_sizes: DataFrame, size: Column, limit: int
) -> tuple[Lookup, int]:
    """Given one row per key, return the rows with ``size`` over ``limit`` and all keys' total size."""
    checkpointed = checkpoint(key_sizes)
    total_size, max_size = checkpointed.agg(F.sum(size), F.max(size)).first()
    oversized = checkpointed.filter(size > limit)
    return (
        Lookup.of(oversized)
        if (max_size or 0) > limit
        else Lookup(oversized.limit(0), 0)
    ), total_size or 0


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits across all cores, ahead of expensive processing.

    Larger inputs are returned unchanged, so this never shuffles more than a few megabytes per core.
    """
    if df.isStreaming or not underutilizes_cores(df):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)


def underutilizes_cores(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is too small to give every core an input split."""
    spark = df.sparkSession
    # PySpark can print this estimate, but has no public API that returns it.
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes < spark.sparkContext.defaultParallelism * SPREAD_BYTES.get(
        spark
    )
