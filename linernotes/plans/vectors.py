"""Similarity analyses over embeddings precomputed by an external encoder."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linernotes.functions.keys import key_prefix
from linernotes.functions.vectors import is_valid_vector, norm
from linernotes.models.clustering import cluster_vectors
from linernotes.operators import contrast, pairs, similarity
from linernotes.operators.audits import audit_vectors
from linernotes.operators.classes import (
    assign_sentiment_classes,
    filter_requested_products,
)
from linernotes.operators.matches import find_center_matches
from linernotes.operators.neighbours import find_nearest_neighbours
from linernotes.operators.sentences import with_sentence_text
from linernotes.operators.themes import MIN_PICK_DISTANCE, ThemeFinder
from linernotes.operators.vector_groups import (
    VectorGroups,
    deduplicate_by_id,
    compute_stored_class_sums,
    group_stored_vectors,
)
from linernotes.scaling.skew import repartition_if_small
from linernotes.schema import CLASS_KEYS
from linernotes.sources.tables import EMBEDDING_DIMENSIONS, read_reviews, read_table
from linernotes.sources.tables import SENTENCE_VECTOR_DIMENSIONS as DIMENSIONS

# Target recall for the approximate nearest neighbour searches.
RECALL = 0.98

# A sum of unit vectors with a norm below this has cancelled out to floating-point noise.
_MIN_DIRECTION_NORM = 1e-12


def audit_sentence_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored vectors that are missing, the wrong length, non-finite, zero or not unit norm."""
    return audit_vectors(
        repartition_if_small(_read_vectors(spark, data_dir)), DIMENSIONS
    )


def pairwise_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full distance matrix for each class of the requested products."""
    requests = read_table(spark, data_dir, "product_requests")
    requested = filter_requested_products(
        assign_sentiment_classes(_read_vectors(spark, data_dir)), requests
    )
    return pairs.compute_distance_matrix(
        requested, CLASS_KEYS, "sentence_key", DIMENSIONS
    )


def class_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact mean pairwise distance between the sentences of each class."""
    return similarity.average_distances(
        compute_stored_class_sums(_read_vectors(spark, data_dir), DIMENSIONS)
    )


def sentence_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sentences of each class from most to least central."""
    return similarity.rank_by_centrality(_read_classes(spark, data_dir))


def class_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most central sentence (medoid) of each class."""
    centers = similarity.centers(_read_classes(spark, data_dir))
    return centers.select(*CLASS_KEYS, "n_sentences", "sentence_key", "mean_distance")


def center_neighbours(
    spark: SparkSession, data_dir: str, k: int = similarity.N_NEIGHBOURS
) -> DataFrame:
    """Return the ``k`` sentences nearest to each class center, with their text from the reviews."""
    center_key = F.first("sentence_key").over(
        Window.partitionBy(*CLASS_KEYS).orderBy("place")
    )
    neighbours = (
        similarity.center_report(_read_classes(spark, data_dir), k)
        .select(
            *CLASS_KEYS,
            "place",
            center_key.alias("center_key"),
            "sentence_key",
            "distance"
        )
        .filter(F.col("place") > 0)
    )
    with_text = with_sentence_text(neighbours, read_reviews(spark, data_dir))
    return with_text.select(*neighbours.columns, "sentence")


def embedding_label_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average distance, center and neighbours per label of a generic embedding table."""
    labelled = read_table(spark, data_dir, "embeddings").filter(
        F.col("label").isNotNull()
    )
    vectors = labelled.withColumnRenamed("embedding", "vector")
    groups = VectorGroups.of(vectors, ["label"], ["vec_id"], EMBEDDING_DIMENSIONS)
    return similarity.center_report(groups).withColumnRenamed(
        "n_sentences", "n_vectors"
    )


def representative_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three reviews per class whose sentences are the most central on average."""
    review_id = key_prefix(F.col("sentence_key"))
    return similarity.find_representative_reviews(
        _read_classes(spark, data_dir), review_id
    )


def sentence_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sentence's silhouette score against the opposite sentiment class."""
    return contrast.compute_silhouettes(_read_classes(spark, data_dir))


def rating_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean distance for each pair of star ratings, to evaluate the class thresholds."""
    deduplicated = deduplicate_by_id(
        repartition_if_small(_read_vectors(spark, data_dir)), "sentence_key"
    )
    return contrast.compute_rating_distances(deduplicated, DIMENSIONS)


def center_matches_in_other_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the class centers of the ten largest products to nearest sentences in other products."""
    return find_center_matches(_read_vectors(spark, data_dir), DIMENSIONS)


def diverse_class_summary(
    spark: SparkSession,
    data_dir: str,
    max_picks: int = 5,
    min_distance: float = MIN_PICK_DISTANCE,
) -> DataFrame:
    """Summarize each class with up to ``max_picks`` central, non-redundant sentences."""
    finder = ThemeFinder(CLASS_KEYS, "sentence_key", DIMENSIONS, min_distance)
    return finder.diverse_picks(
        assign_sentiment_classes(_read_vectors(spark, data_dir)), max_picks
    )


def class_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each class into up to three themes, each with its own central sentence."""
    finder = ThemeFinder(CLASS_KEYS, "sentence_key", DIMENSIONS)
    return finder.themes(assign_sentiment_classes(_read_vectors(spark, data_dir)))


def approx_pair_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate pairwise distance quantiles per class.

    These distinguish a single diffuse cluster from several compact ones.
    """
    classified = assign_sentiment_classes(_read_vectors(spark, data_dir))
    return pairs.compute_distance_quantiles(
        classified, CLASS_KEYS, "sentence_key", DIMENSIONS
    )


def approx_sentence_neighbours(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Find each sentence's ``k`` approximate nearest neighbours within its class."""
    valid_vectors = _deduplicate_usable_vectors(
        assign_sentiment_classes(_read_vectors(spark, data_dir))
    )
    neighbours = find_nearest_neighbours(
        valid_vectors, CLASS_KEYS, "sentence_key", DIMENSIONS, k, RECALL
    )
    return neighbours.withColumnRenamed("neighbour", "neighbour_key")


def approx_similar_products(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Find each product's ``k`` approximate nearest neighbours by summed sentence vectors."""
    vectors = _read_vectors(spark, data_dir).filter(F.col("product_id").isNotNull())
    products = VectorGroups.of_distinct(
        vectors, ["product_id"], ["sentence_key"], DIMENSIONS
    )
    directions = products.sums().withColumnRenamed("direction", "vector")
    valid_directions = directions.filter(norm("vector") > _MIN_DIRECTION_NORM)
    neighbours = find_nearest_neighbours(
        valid_directions, [], "product_id", DIMENSIONS, k, RECALL
    )
    return neighbours.withColumnRenamed("neighbour", "similar_product_id")


def corpus_themes(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Cluster the sentences of all products into ``k`` themes."""
    return cluster_vectors(
        _deduplicate_usable_vectors(_read_vectors(spark, data_dir)),
        "sentence_key",
        DIMENSIONS,
        k,
    )


def _read_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sentence_vectors")


def _read_classes(spark: SparkSession, data_dir: str) -> VectorGroups:
    return group_stored_vectors(_read_vectors(spark, data_dir), DIMENSIONS)


def _deduplicate_usable_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(is_valid_vector("vector", DIMENSIONS)).dropDuplicates(
        ["sentence_key"]
    )
