"""Exact summary statistics for a review corpus, computed from its entity counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linernotes.operators.activity import (
    compute_entity_counts,
    entity_id,
    median_count,
    count_reviews_by,
)
from linernotes.scaling.ranking import ascending_nulls_last, top_k_per_group
from linernotes.schema import ENTITY_KEYS, REVIEW_COLUMNS

TOP_K = 10

PROFILE_SCHEMA = "metric string, place int, entity_id string, metric_value double"

# Maps each scalar profile metric to its source column in the summary.
_SCALAR_METRICS = {
    "reviews": "n_reviews",
    "customers": "n_customers",
    "products": "n_products",
    "median_per_customer": "median_per_customer",
    "median_per_product": "median_per_product",
}


def select_top_entities(
    entity_stats: DataFrame, score_column: str, k: int = TOP_K
) -> DataFrame:
    """Return the top ``k`` customers and top ``k`` products by score, breaking ties by smallest id."""
    order = [F.desc(score_column), *ascending_nulls_last(*ENTITY_KEYS.values())]
    return top_k_per_group(entity_stats, ["entity"], order, k)


def report_top_entities(
    entity_stats: DataFrame, score_column: str, k: int = TOP_K
) -> DataFrame:
    """Return the top entities as ``entity``, ``place``, ``entity_id`` and the score column."""
    ranked = select_top_entities(entity_stats, score_column, k)
    return ranked.select(
        "entity", "place", entity_id().alias("entity_id"), score_column
    )


def profile(entity_counts: DataFrame, k: int = TOP_K) -> DataFrame:
    """Return totals, medians, maxima and top-k lists as (metric, place, entity_id, metric_value).

    ``entity_counts`` is read twice, so it should be persisted or checkpointed.
    """
    return build_profile_rows(
        entity_counts.agg(*_summary_aggregates()), entity_counts, k
    )


def build_profile_rows(
    summary: DataFrame, entity_counts: DataFrame, k: int = TOP_K
) -> DataFrame:
    """Build a profile from one row of totals and medians, and counts covering the top entities."""
    metric_columns = (
        F.col(name).cast("double").alias(metric)
        for metric, name in _SCALAR_METRICS.items()
    )
    scalar_rows = summary.select(
        F.lit(1).alias("place"),
        F.lit(None).cast("string").alias("entity_id"),
        *metric_columns,
    ).unpivot(["place", "entity_id"], None, "metric", "metric_value")
    top_metric = F.format_string("top_%ss", "entity")
    max_metric = F.when(F.col("place") == 1, F.format_string("max_per_%s", "entity"))
    top_rows = report_top_entities(entity_counts, "review_count", k).select(
        F.explode(F.array_compact(F.array(top_metric, max_metric))).alias("metric"),
        "place",
        "entity_id",
        F.col("review_count").cast("double").alias("metric_value"),
    )
    return top_rows.unionByName(scalar_rows)


def profile_by(reviews: DataFrame, *columns: str) -> DataFrame:
    """Return one row of totals, maxima and medians for each combination of ``columns``."""
    return (
        compute_entity_counts(reviews, columns)
        .groupBy(*columns)
        .agg(*_summary_aggregates())
    )


def _summary_aggregates() -> list[Column]:
    def when_entity(entity: str, column: str) -> Column:
        return F.when(F.col("entity") == entity, F.col(column))

    return [
        F.coalesce(F.sum(when_entity("customer", "n_rows")), F.lit(0)).alias(
            "n_reviews"
        ),
        *(F.count(key).alias(f"n_{entity}s") for entity, key in ENTITY_KEYS.items()),
        *(
            F.max(when_entity(entity, "review_count")).alias(f"max_per_{entity}")
            for entity in ENTITY_KEYS
        ),
        *(median_count(entity).alias(f"median_per_{entity}") for entity in ENTITY_KEYS),
    ]


def compute_count_distribution(reviews: DataFrame) -> DataFrame:
    """Count entities by review count, with the share of entities and reviews at or above each."""
    histogram = (
        compute_entity_counts(reviews)
        .groupBy("entity", "review_count")
        .agg(F.count("*").alias("n_entities"))
    )
    entity_window = Window.partitionBy("entity")
    cumulative_window = entity_window.orderBy(F.desc("review_count"))

    def cumulative_share(weight: Column) -> Column:
        return F.try_divide(
            F.sum(weight).over(cumulative_window), F.sum(weight).over(entity_window)
        )

    return histogram.withColumns(
        {
            "entity_share_at_least": cumulative_share(F.col("n_entities")),
            "review_share_at_least": cumulative_share(
                F.col("n_entities") * F.col("review_count")
            ),
        }
    )


def query_reviews(reviews: DataFrame, statement: str) -> DataFrame:
    """Run a SQL statement that may reference ``{reviews}``, ``{customers}`` and ``{products}``.

    The last two have columns ``(customer_id, c_count)`` and ``(product_id, p_count)``. The names
    are bound for this statement only, so they do not shadow session tables. Escape literal braces
    by doubling them.
    """
    return reviews.sparkSession.sql(
        statement,
        reviews=reviews.select(*REVIEW_COLUMNS),
        customers=count_reviews_by(reviews, "customer_id").toDF(
            "customer_id", "c_count"
        ),
        products=count_reviews_by(reviews, "product_id").toDF("product_id", "p_count"),
    )
