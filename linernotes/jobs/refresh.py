"""Tables derived from a review store and refreshed incrementally from each merge's changes."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.jobs.review_store import ReviewStore
from linernotes.operators.activity import (
    Activity,
    ActivityThresholds,
    aggregate_per_entity,
)
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.operators.curation import curate
from linernotes.operators.encoders import SentenceEncoder, encode_unit_vectors
from linernotes.operators.similarity import average_distances
from linernotes.operators.vector_groups import (
    CLASS_SUMS_SCHEMA,
    update_group_sums,
    compute_group_sums,
)
from linernotes.scaling.materialize import checkpoint
from linernotes.schema import CLASS_KEYS, REVIEW_COLUMNS, REVIEW_SCHEMA
from linernotes.sources.stored import StoredTable


class DerivedTable(ABC):
    """An incrementally maintained table whose version numbers match those of its source store."""

    def __init__(self, store: ReviewStore, table: StoredTable):
        self.store = store
        self.table = table

    def refresh(self, start: int | None = None) -> None:
        """Apply each unprocessed merge exactly once.

        A new table is first built from version ``start`` of the store, by default the latest.
        """
        if not self.table.exists:
            start = self.store.version if start is None else start
            self.table.replace(self._build(self.store.read(start)), start)
        for version in range(self.table.next_version, self.store.version + 1):
            self.table.update(
                self._changed_rows(self.store.transition(version)), version
            )

    @abstractmethod
    def _build(self, reviews: DataFrame) -> DataFrame:
        """Compute the full table from a snapshot of the reviews."""

    @abstractmethod
    def _changed_rows(self, transition: DataFrame) -> DataFrame:
        """Return the rows to upsert for one merge."""


class CuratedTable(DerivedTable):
    """The curated reviews of a store, maintained incrementally.

    A merge affects the reviews in its change feed, plus existing reviews whose customer or product
    crosses an activity threshold. Only those are checked for length, shuffled and written.
    """

    def __init__(
        self,
        store: ReviewStore,
        path: str,
        thresholds: ActivityThresholds,
        splitter: Splitter = STANDARD_SPLITTER,
    ):
        schema = f"{REVIEW_SCHEMA}, copies bigint, delta bigint"
        super().__init__(
            store, StoredTable(store.table.spark, path, schema, key=REVIEW_COLUMNS)
        )
        self.thresholds = thresholds
        self.splitter = splitter

    def read(self) -> DataFrame:
        """Return the curated reviews, including duplicates."""
        copies = F.explode(F.array_repeat(F.lit(True), F.col("copies").cast("int")))
        return self.table.read().select(*REVIEW_COLUMNS, copies).select(*REVIEW_COLUMNS)

    def changes(self, version: int) -> DataFrame:
        """Return the reviews added or removed by one merge, with the row count ``delta`` of each."""
        return self.table.read_delta(version).drop("copies")

    def _build(self, reviews: DataFrame) -> DataFrame:
        curated = curate(reviews, self.thresholds, splitter=self.splitter)
        return curated.withColumns({"copies": F.lit(1), "delta": F.lit(1)})

    def _changed_rows(self, transition: DataFrame) -> DataFrame:
        snapshots = ("before", "after")
        counts = aggregate_per_entity(
            transition,
            F.count("*").alias("n_rows"),
            *(
                F.count(F.when(F.col(snapshot), F.col("review_id"))).alias(snapshot)
                for snapshot in snapshots
            ),
        )
        meets_threshold = F.struct(
            *(
                self.thresholds.reached(snapshot).alias(snapshot)
                for snapshot in snapshots
            )
        )
        activity = Activity.of_counts(counts.withColumn("reached", meets_threshold))
        was_eligible, is_eligible = (
            (
                F.col(snapshot) & F.col("active")[snapshot] & F.col("popular")[snapshot]
            ).cast("int")
            for snapshot in snapshots
        )
        changed_reviews = (
            activity.attach(transition, value="reached", names=("active", "popular"))
            .filter(was_eligible != is_eligible)
            .groupBy(*REVIEW_COLUMNS)
            .agg(
                F.sum(is_eligible).alias("copies"),
                F.sum(is_eligible - was_eligible).alias("delta"),
            )
            .filter(F.col("delta") != 0)
        )
        # Checkpoint so the optimizer cannot push the expensive length filter below the cheap ones.
        return self.splitter.long_enough(checkpoint(changed_reviews))


class ClassDistances(DerivedTable):
    """The exact average sentence distance for each class in a store, maintained incrementally.

    Each class is stored as the sum of its unit vectors. A merge subtracts replaced or deleted
    reviews and adds the new ones, so unchanged reviews are never re-encoded.
    """

    def __init__(
        self,
        store: ReviewStore,
        path: str,
        encoder: SentenceEncoder,
        splitter: Splitter = STANDARD_SPLITTER,
    ):
        super().__init__(
            store, StoredTable(store.table.spark, path, CLASS_SUMS_SCHEMA, CLASS_KEYS)
        )
        self.encoder = encoder
        self.splitter = splitter

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``n_sentences`` and ``avg_distance`` per class, by default at the latest version."""
        sums = self.table.read(before=None if version is None else version + 1)
        return average_distances(sums.filter(F.col("n_sentences") > 0)).drop("n_usable")

    def _build(self, reviews: DataFrame) -> DataFrame:
        return self._sums(reviews)

    def _changed_rows(self, transition: DataFrame) -> DataFrame:
        sums = self._sums(transition.filter(F.col("before") != F.col("after")), "after")
        sign = F.when(F.col("after"), 1).otherwise(-1)
        signed_sums = sums.select(
            *CLASS_KEYS,
            (sign * F.col("n_sentences")).alias("n_sentences"),
            (sign * F.col("n_usable")).alias("n_usable"),
            F.transform("direction", lambda value: sign * value).alias("direction"),
        )
        return update_group_sums(
            self.table.read(), signed_sums, CLASS_KEYS, self.encoder.dimensions
        )

    def _sums(self, reviews: DataFrame, *extra_keys: str) -> DataFrame:
        unit_vectors = encode_unit_vectors(
            assign_sentiment_classes(reviews), self.encoder, self.splitter
        )
        return compute_group_sums(
            unit_vectors, [*CLASS_KEYS, *extra_keys], self.encoder.dimensions
        )
