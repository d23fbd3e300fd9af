"""Plans for review counts per customer and product, and for activity-based curation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.operators import curation, profile, sketches
from linernotes.operators.activity import Activity, ActivityThresholds, count_reviews_by
from linernotes.sources.tables import read_reviews, read_table

_REVIEW_ID_COLUMNS = ("customer_id", "review_id", "product_id")

# Neither join is skewed: both follow an aggregation, and the first is also salted.
RATING_BREAKDOWN = """
    WITH totals AS (
        SELECT star_rating, count(*) AS n_reviews,
               count(DISTINCT customer_id) AS n_customers,
               count(DISTINCT product_id) AS n_products
        FROM {reviews} GROUP BY star_rating),
    inactive AS (
        SELECT customer_id AS id, explode(sequence(0, 255)) AS salt
        FROM {customers} WHERE c_count < 1),
    combinations AS (
        SELECT star_rating, customer_id, product_id, count(customer_id) AS n_rows
        FROM {reviews} GROUP BY star_rating, customer_id, product_id),
    of_active_customers AS (
        SELECT star_rating, product_id, sum(n_rows) AS n_rows
        FROM combinations
        ANTI JOIN inactive ON customer_id = id AND pmod(hash(product_id), 256) = salt
        GROUP BY star_rating, product_id),
    active AS (
        SELECT star_rating, sum(n_rows) AS n_active
        FROM of_active_customers JOIN {products} USING (product_id)
        WHERE p_count >= 2 GROUP BY star_rating)
    SELECT totals.*, coalesce(n_active, 0) AS n_active
    FROM totals LEFT JOIN active ON totals.star_rating <=> active.star_rating
"""


def reviews_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per customer. Reviews with a null customer are grouped into one row."""
    return count_reviews_by(read_reviews(spark, data_dir), "customer_id")


def reviews_per_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per product. Reviews with a null product are grouped into one row."""
    return count_reviews_by(read_reviews(spark, data_dir), "product_id")


def reviews_with_activity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add customer and product review counts to each review, flagging those at or above median."""
    reviews_df = read_reviews(spark, data_dir).select(*_REVIEW_ID_COLUMNS)
    activity = Activity.of(reviews_df)
    medians = activity.medians()
    return activity.attach(reviews_df).withColumns(
        {
            "active_customer": F.col("c_count") >= medians.customer,
            "popular_product": F.col("p_count") >= medians.product,
        }
    )


def review_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full distributions of reviews per customer and per product."""
    return profile.compute_count_distribution(read_reviews(spark, data_dir))


def profile_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the corpus by review year to show how the thresholds would drift."""
    reviews_df = read_table(spark, data_dir, "reviews").withColumn(
        "review_year", F.year("review_date")
    )
    return profile.profile_by(reviews_df, "review_year")


def sql_over_review_views(
    spark: SparkSession, data_dir: str, statement: str = RATING_BREAKDOWN
) -> DataFrame:
    """Run ad hoc SQL over the reviews and their counts. Defaults to a breakdown by rating."""
    return profile.query_reviews(read_reviews(spark, data_dir), statement)


def median_sentences_per_customer(
    spark: SparkSession, data_dir: str, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Compute each customer's median review length in sentences, over curated reviews."""
    curated_df = curation.curate(
        read_reviews(spark, data_dir), ActivityThresholds(), splitter=splitter
    )
    return curation.compute_median_lengths(curated_df, "customer_id", splitter)


def median_sentences_per_product(
    spark: SparkSession, data_dir: str, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Compute each product's median review length in sentences, over curated reviews."""
    curated_df = curation.curate(
        read_reviews(spark, data_dir), ActivityThresholds(), splitter=splitter
    )
    return curation.compute_median_lengths(curated_df, "product_id", splitter)


def curation_funnel(
    spark: SparkSession, data_dir: str, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Count the reviews dropped by each rule of median-based curation, and those retained."""
    reviews_df = read_reviews(spark, data_dir)
    activity = Activity.of(reviews_df)
    return curation.build_curation_funnel(
        reviews_df, activity, activity.medians(), splitter
    )


def curation_threshold_sweep(
    spark: SparkSession, data_dir: str, candidates: Sequence[int] = (1, 2, 3, 5, 10)
) -> DataFrame:
    """Report what curation retains for each pair of candidate thresholds, to help tune them."""
    return curation.sweep_thresholds(read_reviews(spark, data_dir), candidates)


def activity_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated subset within which every customer and product meets its median count."""
    curated_df, medians = curation.curate_by_medians(read_reviews(spark, data_dir))
    return curation.compute_activity_core(
        curated_df.select(*_REVIEW_ID_COLUMNS), medians
    )


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fast profile with approximate distinct counts and medians."""
    return sketches.estimate_profile(read_reviews(spark, data_dir))


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers and products with at least 0.5% of all reviews in a single scan."""
    return sketches.find_frequent_entities(read_reviews(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of review length per product."""
    return sketches.estimate_length_quantiles(
        read_reviews(spark, data_dir), "product_id"
    )
