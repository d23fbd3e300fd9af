"""Plans that split, tokenize and embed review text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes.functions.keys import sentence_key
from linernotes.functions.splitters import (
    STANDARD_SPLITTER,
    AbbreviationSplitter,
    Splitter,
)
from linernotes.functions.text import MIN_SENTENCES, normalize, sentence_count, words
from linernotes.models.boundaries import BoundaryModel
from linernotes.operators.classes import (
    assign_sentiment_classes,
    filter_requested_products,
)
from linernotes.operators.encoders import HashedEncoder, SentenceEncoder, embed
from linernotes.operators.gaps import find_distinctive_words
from linernotes.operators.sentences import (
    compare_splitters,
    explode_sentences,
    compute_sentence_totals,
    get_training_sentences,
    build_vocabulary,
    with_sentence_text,
)
from linernotes.operators.word_counts import plan_product_layout
from linernotes.plans.inputs import ABBREVIATIONS, load_pretrained_encoder
from linernotes.scaling.skew import repartition_if_small
from linernotes.schema import CLASS_KEYS
from linernotes.sources.tables import read_reviews, read_table


def select_product_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positive and negative reviews of the requested products."""
    labelled = assign_sentiment_classes(read_reviews(spark, data_dir)).filter(
        F.col("review_body").isNotNull()
    )
    return filter_requested_products(
        labelled, read_table(spark, data_dir, "product_requests")
    )


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split reviews into one row per sentence, with its position and sentence key."""
    key_col = sentence_key(F.col("review_id"), F.col("sentence_pos")).alias(
        "sentence_key"
    )
    sentences = explode_sentences(_read_review_bodies(spark, data_dir))
    return sentences.select("review_id", "sentence_pos", key_col, "sentence")


def split_sentences_keeping_abbreviations(
    spark: SparkSession, data_dir: str, abbreviations: Sequence[str] = ABBREVIATIONS
) -> DataFrame:
    """Split reviews into sentences without treating the given abbreviations as boundaries."""
    return explode_sentences(
        _read_review_bodies(spark, data_dir), AbbreviationSplitter(abbreviations)
    )


def split_sentences_trained_model(
    spark: SparkSession, data_dir: str, model: BoundaryModel | None = None
) -> DataFrame:
    """Split reviews with a statistical sentence boundary model, fitted on them by default."""
    bodies = _read_review_bodies(spark, data_dir)
    return explode_sentences(bodies, model or BoundaryModel.fit(bodies))


def splitter_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the choice of splitter affects sentence counts, and therefore curation."""
    bodies = _read_review_bodies(spark, data_dir)
    splitters = {
        "standard": STANDARD_SPLITTER,
        "abbreviations": AbbreviationSplitter(ABBREVIATIONS),
        "trained": BoundaryModel.fit(bodies),
    }
    return compare_splitters(bodies, splitters)


def sentences_per_review(
    spark: SparkSession, data_dir: str, min_sentences: int = MIN_SENTENCES
) -> DataFrame:
    """Count the sentences in each review and flag reviews with at least ``min_sentences``."""
    n_sentences = sentence_count("review_body").alias("n_sentences")
    long_enough = F.coalesce(F.col("n_sentences") >= min_sentences, F.lit(False))
    counts = repartition_if_small(read_reviews(spark, data_dir)).select(
        "review_id", "product_id", n_sentences
    )
    return counts.withColumn("long_enough", long_enough)


def tokenize_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip punctuation from each sentence, lowercase it and split it into tokens."""
    normalized = explode_sentences(_read_review_bodies(spark, data_dir)).select(
        "review_id", "sentence_pos", normalize("sentence").alias("normalized")
    )
    return normalized.withColumn("tokens", words("normalized"))


def tokenized_class_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tokenized Word2Vec training sentences for every class."""
    sentences = get_training_sentences(
        assign_sentiment_classes(read_reviews(spark, data_dir))
    )
    tokens = words("normalized").alias("tokens")
    return sentences.select(*CLASS_KEYS, "review_id", "sentence_pos", tokens)


def lookup_sentence_text(
    spark: SparkSession, data_dir: str, splitter: Splitter = STANDARD_SPLITTER
) -> DataFrame:
    """Look up the sentence text for each stored vector's key, with a status explaining misses."""
    keys = (
        read_table(spark, data_dir, "sentence_vectors")
        .select("sentence_key")
        .distinct()
    )
    return with_sentence_text(keys, read_reviews(spark, data_dir), splitter)


def class_sentence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews and sentences per class, to show which classes are large enough to analyse."""
    return compute_sentence_totals(
        assign_sentiment_classes(read_reviews(spark, data_dir)), CLASS_KEYS
    )


def sentiment_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a vocabulary per sentiment and flag words in the pretrained encoder's vocabulary."""
    reviews = assign_sentiment_classes(read_reviews(spark, data_dir))
    encoder_words = read_table(spark, data_dir, "encoder_words").withColumn(
        "in_encoder", F.lit(True)
    )
    vocabulary = build_vocabulary(
        get_training_sentences(reviews), ["sentiment"], plan_product_layout(reviews)
    )
    flagged = vocabulary.join(encoder_words, "word", "left").fillna(
        {"in_encoder": False}
    )
    return flagged.select(*vocabulary.columns, "in_encoder")


def class_distinctive_words(
    spark: SparkSession,
    data_dir: str,
    k: int = 10,
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Return the ``k`` most distinctive words in each product's positive and negative classes."""
    reviews = assign_sentiment_classes(read_reviews(spark, data_dir))
    return find_distinctive_words(
        get_training_sentences(reviews, splitter), k, plan_product_layout(reviews)
    )


def embed_sentences(
    spark: SparkSession,
    data_dir: str,
    encoder: SentenceEncoder | None = None,
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Embed each sentence as a unit vector, using the pretrained word vectors by default."""
    return embed(
        _read_review_bodies(spark, data_dir),
        encoder or load_pretrained_encoder(spark, data_dir),
        splitter,
    )


def embed_sentences_hashed(
    spark: SparkSession, data_dir: str, dimensions: int = 64
) -> DataFrame:
    """Embed each sentence as a vector of hashed token counts. No pretrained model is required."""
    return HashedEncoder(dimensions).count(
        explode_sentences(_read_review_bodies(spark, data_dir))
    )


def _read_review_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir).select("review_id", "review_body")
