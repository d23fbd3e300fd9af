"""Grouped vectors, partitioned so that repeated aggregations and joins do not reshuffle them."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.vectors import unit_vector, vector_sum
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.scaling.blocks import VALUES_PER_TASK
from linernotes.scaling.materialize import cached, checkpoint
from linernotes.scaling.skew import Lookup, ShardLayout, underutilizes_cores
from linernotes.schema import CLASS_KEYS
from linernotes.settings import BROADCAST_BYTES

CLASS_SUMS_SCHEMA = (
    "product_id string, sentiment string, "
    "n_sentences bigint, n_usable bigint, direction array<double>"
)

# Approximate size of a per-group row excluding its vector: keys, counts and possibly a sentence.
_GROUP_OVERHEAD_BYTES = 256

# Size of one 64-bit bitmap bucket when stored as a row of a broadcast table.
_BUCKET_BYTES = 48


def with_unit_vector(df: DataFrame, dimensions: int) -> DataFrame:
    """Replace ``vector`` with its L2-normalized form, ``unit`` (null if it has no direction)."""
    return df.withColumn("unit", unit_vector("vector", dimensions)).drop("vector")


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Return one row per id, assuming duplicates are rare and rows sharing an id are identical.

    Duplicate ids are detected from the id column alone and hashed into a bitmap that always fits in
    a broadcast. Only rows that match the bitmap are shuffled. A fuller bitmap yields more false
    positives, which increases the shuffle size but does not affect the result.
    """
    n_buckets = max(BROADCAST_BYTES.get(df.sparkSession) // _BUCKET_BYTES, 1)
    id_hash = F.xxhash64(id_column)
    bucket = F.pmod(F.shiftright(id_hash, 6), F.lit(n_buckets)).alias("_bucket")
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), id_hash.bitwiseAND(63).cast("int")
    )
    duplicate_ids = df.groupBy(id_column).count().filter(F.col("count") > 1)
    bitmap = Lookup.of(duplicate_ids.groupBy(bucket).agg(F.bit_or(mask).alias("_bits")))
    flagged_df = bitmap.join_onto(df.select("*", bucket), ["_bucket"], "left")
    is_unique = F.zeroifnull("_bits").bitwiseAND(mask) == 0
    deduped_df = (
        flagged_df.filter(~is_unique).select(df.columns).dropDuplicates([id_column])
    )
    return flagged_df.filter(is_unique).select(df.columns).unionByName(deduped_df)


def compute_group_sums(
    units_df: DataFrame, keys: Sequence[str], dimensions: int
) -> DataFrame:
    """Compute ``n_sentences``, ``n_usable`` and ``direction`` (the unit vector sum) per group."""
    return units_df.groupBy(*keys).agg(
        F.count("*").alias("n_sentences"),
        F.count("unit").alias("n_usable"),
        vector_sum("unit", dimensions).alias("direction"),
    )


def update_group_sums(
    stored_df: DataFrame, delta_df: DataFrame, keys: Sequence[str], dimensions: int
) -> DataFrame:
    """Return updated sums for only the groups that appear in ``delta_df``."""
    delta_df = checkpoint(delta_df)
    affected_df = stored_df.join(delta_df, list(keys), "semi").select(*delta_df.columns)
    partial_sums = delta_df.unionByName(affected_df)
    return partial_sums.groupBy(*keys).agg(
        F.sum("n_sentences").alias("n_sentences"),
        F.sum("n_usable").alias("n_usable"),
        vector_sum("direction", dimensions).alias("direction"),
    )


@dataclass(frozen=True)
class VectorGroups:
    """Rows with a ``unit`` column, grouped by non-null ``keys``.

    ``ids`` are the columns that identify a row within its group and act as tie-breakers.

    Without a ``layout``, partitioning is arbitrary and per-group values are joined as a lookup
    table, which suits a small number of groups. With one, the rows are partitioned and sorted by
    it, large groups are sharded, and per-group values are shuffled to the matching partitions.
    """

    rows: DataFrame
    keys: Sequence[str]
    ids: Sequence[str]
    dimensions: int
    layout: ShardLayout | None = None

    @classmethod
    def of(
        cls,
        vectors_df: DataFrame,
        keys: Sequence[str],
        ids: Sequence[str],
        dimensions: int,
    ) -> "VectorGroups":
        """Group any DataFrame that has a ``vector`` column, keeping duplicate rows."""
        layout = ShardLayout.measure(vectors_df, keys, VALUES_PER_TASK // dimensions)
        return cls(
            with_unit_vector(vectors_df, dimensions), keys, ids, dimensions
        ).arranged(layout)

    @classmethod
    def of_distinct(
        cls,
        vectors_df: DataFrame,
        keys: Sequence[str],
        ids: Sequence[str],
        dimensions: int,
    ) -> "VectorGroups":
        """Like ``of``, but deduplicate by id in the same shuffle that partitions the groups."""
        layout = ShardLayout.measure(vectors_df, keys, VALUES_PER_TASK // dimensions)
        if layout.splits_keys:
            vectors_df = _deduplicate_hot_ids(vectors_df, ids)
        deduped_df = layout.scatter(vectors_df, F.xxhash64(*ids)).dropDuplicates(
            [*layout.columns, *ids]
        )
        units_df = with_unit_vector(
            deduped_df.sortWithinPartitions(*layout.columns), dimensions
        )
        return cls(units_df, keys, ids, dimensions, layout)

    def arranged(self, layout: ShardLayout) -> "VectorGroups":
        """Repartition by ``layout`` if there are too many groups to broadcast a vector for each."""
        expected_bytes = layout.n_keys * (8 * self.dimensions + _GROUP_OVERHEAD_BYTES)
        if expected_bytes <= BROADCAST_BYTES.get(self.rows.sparkSession):
            return self
        sharded_df = layout.scatter(
            self.rows, F.xxhash64(*self.ids, F.spark_partition_id())
        )
        return replace(
            self, rows=sharded_df.sortWithinPartitions(*layout.columns), layout=layout
        )

    def with_rows(self, df: DataFrame) -> "VectorGroups":
        """Return the same grouping over ``df``, which must be derived from the current rows."""
        return replace(self, rows=df)

    @contextmanager
    def cached(self) -> Iterator["VectorGroups"]:
        """Cache the rows for the duration of a multi-pass computation."""
        with cached(self.rows):
            yield self

    def sums(self, *subgroup_keys: str) -> DataFrame:
        """Apply ``compute_group_sums`` per group, or per subgroup if extra keys are given."""
        return compute_group_sums(
            self.rows, [*self.keys, *subgroup_keys], self.dimensions
        )

    def join(self, per_group_df: DataFrame) -> DataFrame:
        """Join per-group values onto the rows that have a non-null ``unit``."""
        usable_df = self.rows.filter(F.col("unit").isNotNull())
        if self.layout is None:
            return Lookup.of(per_group_df).join_onto(usable_df, self.keys)
        return self.layout.join(usable_df, per_group_df)


@dataclass(frozen=True)
class ColocatedGroups:
    """Vector groups split by whether they fit in a single partition.

    Each ``small`` group is contiguous within one partition, so one task can process it locally.
    The ``large`` groups, if any, span multiple partitions.
    """

    small: VectorGroups
    large: VectorGroups | None


def group_stored_vectors(vectors_df: DataFrame, dimensions: int) -> VectorGroups:
    """Group rated sentence vectors by product and sentiment, deduplicated by ``sentence_key``."""
    labeled_df = assign_sentiment_classes(vectors_df).select(
        *CLASS_KEYS, "sentence_key", "vector"
    )
    return VectorGroups.of_distinct(
        labeled_df, CLASS_KEYS, ["sentence_key"], dimensions
    )


def compute_stored_class_sums(vectors_df: DataFrame, dimensions: int) -> DataFrame:
    """Compute the group sums of ``group_stored_vectors`` for callers that need no second pass.

    An input that already uses all cores is aggregated without repartitioning. A smaller one is
    shuffled to increase parallelism, and that shuffle also removes the duplicates.
    """
    if underutilizes_cores(vectors_df):
        return group_stored_vectors(vectors_df, dimensions).sums()
    deduped_df = deduplicate_by_id(assign_sentiment_classes(vectors_df), "sentence_key")
    return compute_group_sums(
        with_unit_vector(deduped_df, dimensions), CLASS_KEYS, dimensions
    )


def _deduplicate_hot_ids(df: DataFrame, ids: Sequence[str]) -> DataFrame:
    """Deduplicate, on the map side, the ids that repeat often enough to overload a task."""
    id_layout = ShardLayout.measure(df, ids)
    if not id_layout.splits_keys:
        return df
    is_hot = id_layout.n_shards > 1
    return df.filter(~is_hot).unionByName(df.filter(is_hot).dropDuplicates(list(ids)))
