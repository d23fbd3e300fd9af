"""Similarity analyses that encode the review text on the fly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.operators import contrast
from linernotes.operators.activity import count_reviews_by
from linernotes.operators.class_reports import ClassTexts
from linernotes.operators.classes import assign_sentiment_classes, get_largest_products
from linernotes.operators.curation import curate_by_medians
from linernotes.operators.encoders import HashedEncoder, encode_unit_vectors
from linernotes.operators.gaps import compute_gap_standard_errors
from linernotes.plans.inputs import load_pretrained_encoder
from linernotes.schema import CLASS_KEYS
from linernotes.sources.tables import read_reviews


def similarity_report_all_products(
    spark: SparkSession, data_dir: str, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Report the average distance, center and ten neighbors per class of each curated product."""
    reviews_df = read_reviews(spark, data_dir)
    encoder = load_pretrained_encoder(spark, data_dir)
    curated_df, _ = curate_by_medians(reviews_df, splitter)
    return ClassTexts.of(
        curated_df, encoder.dimensions, splitter, reviews_df
    ).center_report(encoder)


def class_gap_standard_errors(
    spark: SparkSession, data_dir: str, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Estimate the standard error of the gap between class distances for each curated product."""
    curated_df, _ = curate_by_medians(read_reviews(spark, data_dir), splitter)
    return compute_gap_standard_errors(
        curated_df, load_pretrained_encoder(spark, data_dir), splitter
    )


def top_products_class_contrast(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Compute within-class and between-class distances for the ``k`` most reviewed products."""
    top_product_ids = get_largest_products(
        count_reviews_by(read_reviews(spark, data_dir), "product_id"), k
    )
    encoder = load_pretrained_encoder(spark, data_dir)
    reviews_df = assign_sentiment_classes(
        read_reviews(spark, data_dir).filter(F.col("product_id").isin(top_product_ids))
    )
    distances_df = contrast.compute_class_contrast(
        encode_unit_vectors(reviews_df, encoder), encoder.dimensions
    )
    exploded_ids = F.posexplode(F.lit(top_product_ids).cast("array<string>")).alias(
        "place", "product_id"
    )
    ranks_df = spark.range(1, numPartitions=1).select(exploded_ids)
    ranked_df = ranks_df.join(distances_df, "product_id", "left").fillna(
        0, ["n_positive", "n_negative"]
    )
    return ranked_df.select((F.col("place") + 1).alias("place"), *distances_df.columns)


def encoder_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each class's average distance and center under the pretrained and hashed encoders."""
    encoders = {
        "pretrained": load_pretrained_encoder(spark, data_dir),
        "hashed": HashedEncoder(),
    }
    return contrast.compare_encoders(read_reviews(spark, data_dir), encoders).select(
        *CLASS_KEYS,
        "n_sentences",
        "pretrained_distance",
        "hashed_distance",
        (F.col("pretrained_center") == F.col("hashed_center")).alias("same_center"),
    )


def customer_self_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's average distance between sentences from different reviews."""
    reviews_df = read_reviews(spark, data_dir).select(
        "customer_id", "review_id", "review_body"
    )
    encoder = load_pretrained_encoder(spark, data_dir)
    units_df = encode_unit_vectors(reviews_df.dropna().distinct(), encoder)
    return contrast.compute_cross_review_distance(
        units_df, "customer_id", encoder.dimensions
    )
