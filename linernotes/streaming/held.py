"""Index of reviews buffered until their customer and product meet the activity thresholds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.operators.activity import entity_id
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup
from linernotes.schema import REVIEW_COLUMNS, REVIEW_SCHEMA
from linernotes.sources.stored import StoredTable

_NUM_BUCKETS = 1 << 20

# Beyond this many buckets, predicate pushdown costs more than it saves.
_MAX_LISTED_BUCKETS = 1000

# A longer IN list is pushed down to Parquet only as a min/max range.
_BUCKETS_PER_PREDICATE = 10

# Small pages let the scan skip data using page-level min/max bucket statistics.
_WRITE_OPTIONS = {"parquet.page.row.count.limit": "100"}

_COMPACTION_INTERVAL_BATCHES = 16


def entity_key() -> Column:
    """Build a string key from the entity type and id, or null if the id is null."""
    return F.concat("entity", F.lit(" "), entity_id())


class PendingReviewIndex:
    """Stores one entry per pending review and ``awaited`` entity that is below its threshold.

    ``other`` holds the review's second awaited entity, if any. Files are sorted by a hash bucket
    of ``awaited``, so looking up a few entities reads only a few pages. When an entity crosses its
    threshold, a single tombstone deletes all its entries. Periodic compaction rewrites the table
    without them.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"bucket int, awaited string, other string, retires boolean, {REVIEW_SCHEMA}"
        self.table = StoredTable(spark, path, schema, write_options=_WRITE_OPTIONS)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the entries that are still pending."""
        return _active_entries(self.table.read(before)).drop("bucket", "retires")

    def wake(self, crossed_df: DataFrame, batch_id: int) -> DataFrame:
        """Return entries whose entity just crossed its threshold, with an ``is_released`` flag.

        A review that also has an active entry under its other entity is released through that
        entry instead. If both entities cross in the same batch, the customer entry releases it.
        """
        resolved_df = checkpoint(self._entries_of(crossed_df, batch_id))
        other_keys_df = (
            resolved_df.select(F.col("other").alias("awaited")).dropna().distinct()
        )
        crossed_products_df = crossed_df.filter(F.col("awaited").startswith("product"))
        pending_df = (
            self._entries_of(other_keys_df, batch_id)
            .select("awaited")
            .subtract(crossed_products_df)
        )
        blocking_keys = Lookup.of(
            pending_df.toDF("other").withColumn("is_released", F.lit(False))
        )
        return blocking_keys.join_onto(resolved_df, ["other"], "left").fillna(
            {"is_released": True}
        )

    def update(
        self, incoming_df: DataFrame, resolved_df: DataFrame, batch_id: int
    ) -> None:
        """Index new reviews under each entity in ``waits_for`` and tombstone resolved entries."""
        other = F.get(F.array_except("waits_for", F.array("awaited")), 0).alias("other")
        entries_df = incoming_df.withColumn("awaited", F.explode("waits_for"))
        tombstones_df = resolved_df.select(
            "awaited", F.lit(True).alias("retires")
        ).distinct()
        output_df = (
            entries_df.select(
                "awaited", other, F.lit(False).alias("retires"), *REVIEW_COLUMNS
            )
            .unionByName(tombstones_df, allowMissingColumns=True)
            .withColumn("bucket", _hash_bucket())
        )
        write = self.table.update
        if (batch_id + 1) % _COMPACTION_INTERVAL_BATCHES == 0:
            write = self.table.replace
            output_df = _active_entries(
                self.table.read(batch_id).unionByName(output_df)
            )
        write(
            output_df.hint("rebalance", "bucket").sortWithinPartitions("bucket"),
            batch_id,
        )

    def _entries_of(self, entities_df: DataFrame, before: int) -> DataFrame:
        buckets = [
            row[0]
            for row in entities_df.select(_hash_bucket()).take(_MAX_LISTED_BUCKETS + 1)
        ]
        index_df = self.table.read(before)
        if not buckets:
            return index_df.limit(0)
        if len(buckets) <= _MAX_LISTED_BUCKETS:
            offsets = range(0, len(buckets), _BUCKETS_PER_PREDICATE)
            in_lists = (
                ", ".join(map(str, buckets[n : n + _BUCKETS_PER_PREDICATE]))
                for n in offsets
            )
            index_df = index_df.filter(
                " OR ".join(f"bucket IN ({in_list})" for in_list in in_lists)
            )
        return _active_entries(
            Lookup.of_stored(entities_df).join_onto(index_df, ["awaited"], "semi")
        )


def _hash_bucket() -> Column:
    return F.pmod(F.hash("awaited"), F.lit(_NUM_BUCKETS))


def _active_entries(index_df: DataFrame) -> DataFrame:
    tombstones = Lookup.of_stored(index_df.filter("retires").select("awaited"))
    return tombstones.join_onto(index_df.filter(~F.col("retires")), ["awaited"], "anti")
