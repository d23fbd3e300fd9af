"""Approximate statistics from hashes and mergeable sketches, for when exact ones are too costly."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linernotes.functions.text import sentence_count
from linernotes.scaling.skew import repartition_if_small
from linernotes.schema import ENTITY_KEYS

LENGTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Maximum relative rank error of a quantile sketch.
RANK_ERROR = 0.001

# Per-partition sketches are merged into this many intermediate groups before the final merge.
_MERGE_FAN_IN = 256


def estimate_profile(reviews: DataFrame) -> DataFrame:
    """Return one row with the exact review count, and estimated distinct and median counts.

    Every entity is counted in a single scan, with nothing persisted. Ids are replaced by 64-bit
    hash codes, which are much cheaper to group and shuffle but can occasionally collide. The lowest
    bit encodes the entity type, and the codes 0 and 1 represent null ids.
    """
    hash_codes = (
        F.when(F.isnotnull(key), F.shiftleft(F.xxhash64(key), 1)).otherwise(0)
        + type_bit
        for type_bit, key in enumerate(ENTITY_KEYS.values())
    )
    hashed = reviews.select(F.explode(F.array(*hash_codes)).alias("code"), "review_id")
    code = F.col("code")
    counts = hashed.groupBy(code).agg(
        F.count("review_id").alias("n"), F.count("*").alias("n_rows")
    )
    type_filters = {
        entity: code.bitwiseAND(1) == type_bit
        for type_bit, entity in enumerate(ENTITY_KEYS)
    }
    return counts.agg(
        F.zeroifnull(F.sum(F.when(type_filters["customer"], F.col("n_rows")))).alias(
            "n_reviews"
        ),
        *(
            F.count_if(is_type & ~code.isin(0, 1)).alias(f"n_{e}s")
            for e, is_type in type_filters.items()
        ),
        *(
            F.median(F.when(is_type, F.col("n"))).alias(f"median_per_{e}")
            for e, is_type in type_filters.items()
        ),
    )


def find_frequent_entities(
    reviews: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the customers and products with at least ``min_share`` of all reviews, in one scan.

    Counts come from a frequent-items sketch and are accurate to within ``error / 2``, as a share
    of all reviews. No entity with a share below ``min_share - error`` is reported.
    """
    max_items_tracked = math.ceil(8 / error)
    threshold = min_share - error / 2
    partial_sketches = (
        reviews.filter(F.col("review_id").isNotNull())
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_FAN_IN)))
        .agg(
            F.count("*").alias("n_reviews"),
            *(
                F.expr(
                    f"approx_top_k_accumulate(string({key}), {max_items_tracked})"
                ).alias(entity)
                for entity, key in ENTITY_KEYS.items()
            ),
        )
        .unpivot("n_reviews", list(ENTITY_KEYS), "entity", "sketch")
    )
    merged_sketches = partial_sketches.groupBy("entity").agg(
        F.sum("n_reviews").alias("total_reviews"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_items_tracked})"))
    estimates = merged_sketches.select(
        "entity", top_items.alias("entity_id", "estimated_count"), "total_reviews"
    )
    is_frequent = F.col("estimated_count") >= threshold * F.col("total_reviews")
    return estimates.filter(is_frequent & F.col("entity_id").isNotNull())


def estimate_length_quantiles(
    reviews: DataFrame,
    key: str,
    quantiles: Mapping[str, float] = LENGTH_QUANTILES,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Estimate quantiles of review length in sentences, for each non-null value of ``key``."""
    estimates = F.percentile_approx(
        sentence_count("review_body"),
        list(quantiles.values()),
        math.ceil(1 / rank_error),
    )
    return (
        repartition_if_small(reviews.dropna(subset=[key, "review_body"]))
        .groupBy(key)
        .agg(F.count("*").alias("n_reviews"), estimates.alias("estimates"))
        .withColumns(
            {name: F.get("estimates", index) for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )
