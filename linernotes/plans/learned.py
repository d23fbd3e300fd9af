"""Plans that train Word2Vec models or a sentiment classifier on the reviews."""

import logging

from pyspark.sql import DataFrame, SparkSession

from linernotes.folders import new_scratch_path
from linernotes.functions.text import words
from linernotes.functions.vectors import unit_vector
from linernotes.jobs.shared_models import build_shared_model_report
from linernotes.models.classifier import classify_unlabelled
from linernotes.models.word2vec import (
    WordModels,
    compute_class_distances,
    checkpoint_training_sentences,
)
from linernotes.operators.classes import (
    assign_sentiment_classes,
    filter_requested_products,
    get_product_classes,
)
from linernotes.operators.sentences import (
    get_training_sentences,
    get_sentences_with_words,
)
from linernotes.operators.similarity import center_report
from linernotes.operators.vector_groups import VectorGroups
from linernotes.scaling.skew import repartition_if_small
from linernotes.schema import CLASS_KEYS, SENTENCE_IDS
from linernotes.sources.tables import read_reviews, read_table

logger = logging.getLogger(__name__)


def word2vec_fit(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Fit a Word2Vec model per sentiment class of one product and return the word vectors."""
    _, models = _fit_product_models(spark, data_dir, product_id)
    return models.vectors


def word2vec_sentence_vectors(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Embed one product's sentences by averaging word vectors from each class's model."""
    sentences, models = _fit_product_models(spark, data_dir, product_id)
    return models.transform(sentences).select(
        *CLASS_KEYS,
        "review_id",
        "sentence_pos",
        words("normalized").alias("tokens"),
        "vector"
    )


def word2vec_center_neighbours(
    spark: SparkSession, data_dir: str, product_id: str | None = None
) -> DataFrame:
    """Return one product's class centers and their ten nearest neighbours, using its own models."""
    sentences, models = _fit_product_models(spark, data_dir, product_id)
    unit_col = unit_vector("vector", models.dimensions)
    vectors = (
        models.transform(sentences).withColumn("unit", unit_col).drop("normalized")
    )
    groups = VectorGroups(vectors, CLASS_KEYS, SENTENCE_IDS, models.dimensions)
    return center_report(groups, carry=["vector"]).drop("avg_distance")


def word2vec_similar_words(
    spark: SparkSession, data_dir: str, min_uses: int = 5
) -> DataFrame:
    """Return the five nearest neighbours of each word that occurs at least ``min_uses`` times.

    A single model is trained on all sentences.
    """
    sentences = checkpoint_training_sentences(
        get_sentences_with_words(read_reviews(spark, data_dir))
    )
    return WordModels.fit(sentences).similar_words(min_uses=min_uses)


def word2vec_requested_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average distance in each class of the requested products, one model per class."""
    requests = read_table(spark, data_dir, "product_requests")
    reviews = filter_requested_products(
        assign_sentiment_classes(read_reviews(spark, data_dir)), requests
    )
    return compute_class_distances(get_training_sentences(reviews), CLASS_KEYS)


def word2vec_shared_model_report(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute each class's average distance, sharing one model per sentiment for comparability."""
    sentences = get_training_sentences(
        assign_sentiment_classes(read_reviews(spark, data_dir))
    )
    return build_shared_model_report(
        sentences, folder or new_scratch_path(spark, "word-vectors")
    )


def classify_neutral_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sentiment of three-star and unrated reviews, plus a holdout set for evaluation."""
    predictions, metrics = classify_unlabelled(
        repartition_if_small(read_table(spark, data_dir, "reviews"))
    )
    logger.info("%s", metrics)
    return predictions.select(
        "review_id", "product_id", "star_rating", "role", "p_positive"
    )


def _fit_product_models(
    spark: SparkSession, data_dir: str, product_id: str | None
) -> tuple[DataFrame, WordModels]:
    reviews = get_product_classes(read_reviews(spark, data_dir), product_id)
    sentences = checkpoint_training_sentences(
        get_training_sentences(reviews), [*CLASS_KEYS, "sentence"]
    )
    return sentences, WordModels.fit(sentences, CLASS_KEYS)
