"""Review counts per customer and per product."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.scaling.materialize import checkpoint, estimate_total_bytes
from linernotes.scaling.skew import Lookup
from linernotes.schema import ENTITY_KEYS

# An entity is identified by its type and id. The other type's id column is null.
ENTITY_COLUMNS = ("entity", *ENTITY_KEYS.values())
ENTITY_SCHEMA = "entity string, customer_id bigint, product_id string"
COUNTS_SCHEMA = f"{ENTITY_SCHEMA}, review_count bigint, n_rows bigint"


@dataclass(frozen=True)
class ActivityThresholds:
    """Minimum review counts for a customer to be active and a product to be popular.

    The defaults are the median counts of a typical corpus of music reviews.
    """

    customer: float = 1
    product: float = 2

    def reached(self, count_column: str = "review_count") -> Column:
        """Return whether a row's count meets the threshold for its entity type."""
        threshold = F.when(F.col("entity") == "customer", self.customer).otherwise(
            self.product
        )
        return F.col(count_column) >= threshold


def has_both_ids() -> Column:
    """Return whether ``customer_id`` and ``product_id`` are both non-null."""
    return F.col("customer_id").isNotNull() & F.col("product_id").isNotNull()


def entity_id() -> Column:
    """Return a per-entity row's id as a string, or null if the id is missing."""
    return F.coalesce(*(F.col(key).cast("string") for key in ENTITY_KEYS.values()))


def count_reviews_by(reviews: DataFrame, key: str) -> DataFrame:
    """Count the non-null review ids for each value of ``key``, including the null key."""
    return reviews.groupBy(key).agg(F.count("review_id").alias("review_count"))


def aggregate_per_entity(
    df: DataFrame, *aggregates: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate per customer and per product in a single scan, optionally also grouped by ``by``."""
    keys = ENTITY_KEYS.values()
    entity = F.when(F.grouping("customer_id") == 0, "customer").otherwise("product")
    grouped = df.groupingSets([[*by, key] for key in keys], *by, *keys)
    return grouped.agg(entity.alias("entity"), *aggregates)


def compute_entity_counts(reviews: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each entity's ``review_count`` (non-null review ids) and ``n_rows``."""
    return aggregate_per_entity(
        reviews,
        F.count("review_id").alias("review_count"),
        F.count("*").alias("n_rows"),
        by=by,
    )


def median_count(entity: str) -> Column:
    """Return an aggregate expression for the exact median ``review_count`` of one entity type.

    Spark computes it by merging histograms of distinct values. Counts that sum to N have fewer than
    sqrt(2N) + 1 distinct values, regardless of the number of entities.
    """
    return F.median(F.when(F.col("entity") == entity, F.col("review_count")))


@dataclass(frozen=True)
class Activity:
    """Materialized entity counts, with methods to enrich and filter reviews."""

    counts: DataFrame

    @classmethod
    def of(cls, reviews: DataFrame) -> "Activity":
        """Compute and checkpoint the entity counts of the given reviews."""
        return cls.of_counts(compute_entity_counts(reviews))

    @classmethod
    def of_counts(cls, counts: DataFrame) -> "Activity":
        """Checkpoint per-entity rows, which have ``n_rows`` and any other columns to attach."""
        return cls(checkpoint(counts))

    def medians(self) -> ActivityThresholds:
        """Return the median counts as thresholds, or 0 if there are no reviews."""
        return self._medians

    @cached_property
    def _medians(self) -> ActivityThresholds:
        medians = self.counts.agg(*map(median_count, ENTITY_KEYS)).first()
        return ActivityThresholds(*(median or 0.0 for median in medians))

    def attach(
        self,
        reviews: DataFrame,
        how: str = "inner",
        value: str = "review_count",
        names: tuple[str, str] = ("c_count", "p_count"),
    ) -> DataFrame:
        """Join the customer's and product's ``value`` onto each review, aliased as ``names``.

        An inner join drops reviews that are missing either id.
        """
        size_bytes = _estimate_bytes_per_entity(self.counts, value)
        for (entity, key), name in zip(ENTITY_KEYS.items(), names):
            counts = self.counts.filter(F.col("entity") == entity)
            lookup = Lookup(
                counts.select(key, F.col(value).alias(name)), size_bytes[entity], counts
            )
            reviews = lookup.join_onto(reviews, [key], how).select(
                *reviews.columns, name
            )
        return reviews

    def keep_active(
        self, reviews: DataFrame, thresholds: ActivityThresholds
    ) -> DataFrame:
        """Return the reviews whose customer and product both meet their thresholds."""
        return self.without(reviews, self.counts.filter(~thresholds.reached()))

    def without(self, reviews: DataFrame, entities: DataFrame) -> DataFrame:
        """Drop reviews that are missing either id or belong to any of ``entities``."""
        filtered = reviews.filter(has_both_ids())
        size_bytes = _estimate_bytes_per_entity(entities)
        for entity, key in ENTITY_KEYS.items():
            if size_bytes[entity]:
                is_entity_type = F.col("entity") == entity
                ids = entities.filter(is_entity_type).select(key)
                excluded = Lookup(
                    ids, size_bytes[entity], self.counts.filter(is_entity_type)
                )
                filtered = excluded.join_onto(filtered, [key], "anti")
        return filtered.select(*reviews.columns)


def _estimate_bytes_per_entity(
    entities: DataFrame, *value_columns: str
) -> dict[str, int]:
    with_ids = entities.filter(entity_id().isNotNull())
    sizes = with_ids.groupBy("entity").agg(
        estimate_total_bytes(with_ids.select(*ENTITY_KEYS.values(), *value_columns))
    )
    return dict.fromkeys(ENTITY_KEYS, 0) | dict(sizes.collect())
