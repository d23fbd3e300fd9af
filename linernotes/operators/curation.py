"""Filter reviews by customer activity, product popularity and sentence count.

Counts are always computed on the unfiltered table, so the rules are independent of each other.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.functions.text import MIN_SENTENCES
from linernotes.operators.activity import (
    ENTITY_COLUMNS,
    Activity,
    ActivityThresholds,
    has_both_ids,
    aggregate_per_entity,
    count_reviews_by,
)
from linernotes.operators.profile import TOP_K, report_top_entities
from linernotes.scaling.materialize import checkpoint
from linernotes.scaling.skew import Lookup, repartition_if_small

# Filtering out a few entities on read is cheaper than checkpointing the rows on every iteration.
_ITERATIONS_PER_REWRITE = 3

# Most cores converge within this many iterations, each of which recounts all remaining rows.
_FULL_ITERATIONS = 6


def curate(
    reviews: DataFrame,
    thresholds: ActivityThresholds,
    min_sentences: int = MIN_SENTENCES,
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Keep reviews that meet both thresholds and have at least ``min_sentences`` sentences."""
    long_reviews = splitter.long_enough(reviews, min_sentences)
    return Activity.of(reviews).keep_active(long_reviews, thresholds)


def curate_by_medians(
    reviews: DataFrame,
    splitter: Splitter = STANDARD_SPLITTER,
    activity: Activity | None = None,
) -> tuple[DataFrame, ActivityThresholds]:
    """Curate using the median review counts as thresholds; return the result and the thresholds.

    ``activity`` does not depend on the splitter, so pass a precomputed one to avoid recounting.
    """
    activity = activity or Activity.of(reviews)
    medians = activity.medians()
    return activity.keep_active(splitter.long_enough(reviews), medians), medians


def compute_median_lengths(
    reviews: DataFrame, key: str, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Compute the review count and exact median review length in sentences, per ``key``."""
    review_lengths = splitter.measure(repartition_if_small(reviews))
    return _median_from_histogram(
        review_lengths.groupBy(key, "n_sentences").count(), [key]
    )


def rank_by_median_length(
    reviews: DataFrame, k: int = TOP_K, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Return the top ``k`` customers and top ``k`` products by median review length."""
    review_lengths = splitter.measure(reviews)
    histogram = aggregate_per_entity(
        review_lengths, F.count("*").alias("count"), by=["n_sentences"]
    )
    return report_top_entities(
        _median_from_histogram(histogram, ENTITY_COLUMNS), "median_sentences", k
    )


def _median_from_histogram(histogram: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's median from one row per distinct length rather than one per review."""
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("n_reviews"),
        F.percentile("n_sentences", 0.5, F.col("count")).alias("median_sentences"),
    )


def build_curation_funnel(
    reviews: DataFrame,
    activity: Activity,
    thresholds: ActivityThresholds,
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Count reviews by the first curation rule they fail, returning one row per outcome."""
    rules = {
        "no_customer": F.isnull("customer_id"),
        "inactive_customer": F.col("c_count") < thresholds.customer,
        "no_product": F.isnull("product_id"),
        "unpopular_product": F.col("p_count") < thresholds.product,
        "no_body": F.isnull("n_sentences"),
        "too_short": F.col("n_sentences") < MIN_SENTENCES,
        "kept": F.lit(True),
    }
    # Count sentences first so that review bodies can be dropped before the joins.
    review_lengths = splitter.measure(repartition_if_small(reviews)).select(
        "customer_id", "product_id", "n_sentences"
    )
    step_no = F.coalesce(
        *(F.when(rule, step) for step, rule in enumerate(rules.values(), start=1))
    )
    outcomes = activity.attach(review_lengths, "left").select(
        step_no.alias("step_no"),
        "customer_id",
        "product_id",
        F.lit(True).alias("is_review"),
    )
    all_steps = reviews.sparkSession.range(1, len(rules) + 1, numPartitions=1).toDF(
        "step_no"
    )
    return (
        outcomes.unionByName(all_steps, allowMissingColumns=True)
        .groupBy(F.col("step_no").cast("int"))
        .agg(
            F.count("is_review").alias("n_reviews"),
            F.count_distinct("customer_id").alias("n_customers"),
            F.count_distinct("product_id").alias("n_products"),
        )
        .withColumn("outcome", F.element_at(F.lit(list(rules)), F.col("step_no")))
        .select("step_no", "outcome", "n_reviews", "n_customers", "n_products")
    )


def sweep_thresholds(
    reviews: DataFrame,
    candidates: Sequence[int],
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Count the reviews, customers and products retained by each pair of candidate thresholds.

    Each is counted once, under the strictest pair it meets, and that small aggregate is then
    summed over the grid. The work on the reviews therefore does not grow with the grid size.
    """
    grid = sorted(set(candidates))
    level_cols = ["c_level", "p_level"]

    def get_highest_threshold_met(count_col: str) -> Column:
        return F.coalesce(*(F.when(F.col(count_col) >= t, t) for t in reversed(grid)))

    def explode_thresholds_up_to(level_col: str) -> Column:
        return F.explode(F.filter(F.lit(grid), lambda t: t <= F.col(level_col)))

    long_reviews = splitter.long_enough(reviews).select("customer_id", "product_id")
    levels_df = (
        Activity.of(reviews)
        .attach(long_reviews)
        .withColumns(
            {
                "c_level": get_highest_threshold_met("c_count"),
                "p_level": get_highest_threshold_met("p_count"),
            }
        )
        .withColumn("cell", F.struct(*level_cols))
    )
    grouping_cols = ["cell", "customer_id", "product_id"]
    level_counts = (
        levels_df.groupingSets([[name] for name in grouping_cols], *grouping_cols)
        .agg(
            *(F.max(name).alias(name) for name in level_cols),
            F.count("*").alias("n_rows")
        )
        .groupBy(*level_cols)
        .agg(
            F.sum(F.when(F.col("cell").isNotNull(), F.col("n_rows"))).alias(
                "n_reviews"
            ),
            F.count("customer_id").alias("n_customers"),
            F.count("product_id").alias("n_products"),
        )
    )
    grid_placeholder_df = reviews.sparkSession.range(1, numPartitions=1).select(
        *(F.lit(grid[-1]).alias(name) for name in level_cols)
    )
    metric_cols = ("n_reviews", "n_customers", "n_products")
    return (
        level_counts.unionByName(grid_placeholder_df, allowMissingColumns=True)
        .withColumn("customer_threshold", explode_thresholds_up_to("c_level"))
        .withColumn("product_threshold", explode_thresholds_up_to("p_level"))
        .groupBy("customer_threshold", "product_threshold")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
    )


def compute_activity_core(
    reviews: DataFrame, thresholds: ActivityThresholds
) -> DataFrame:
    """Return the k-core: the largest subset where every customer and product meets its threshold.

    Dropping one entity's reviews can push another below its threshold, so customers and products
    are pruned alternately until convergence. Each iteration counts one entity type and materializes
    only the ids to drop. Later iterations drop few rows, so they recount only the entities that
    just lost a review. The result includes the final ``c_count`` and ``p_count``.
    """
    min_counts = {"customer_id": thresholds.customer, "product_id": thresholds.product}
    remaining_df = recount_df = checkpoint(reviews.filter(has_both_ids()))
    for iteration, (key, other_key) in enumerate(
        itertools.cycle(itertools.permutations(min_counts)), start=1
    ):
        below_threshold_df = count_reviews_by(recount_df, key).filter(
            F.col("review_count") < min_counts[key]
        )
        dropped_ids = Lookup.of(below_threshold_df.select(key))
        if dropped_ids.is_empty and iteration > 1:
            return Activity.of(remaining_df).attach(
                remaining_df.select(reviews.columns)
            )
        dropped_df, remaining_df = (
            dropped_ids.join_onto(remaining_df, [key], how) for how in ("semi", "anti")
        )
        if iteration % _ITERATIONS_PER_REWRITE == 0 or not dropped_ids.fits_broadcast:
            remaining_df = checkpoint(remaining_df)
        recount_df = remaining_df
        if iteration >= _FULL_ITERATIONS:
            recount_df = Lookup.of(dropped_df.select(other_key).distinct()).join_onto(
                remaining_df, [other_key], "semi"
            )
