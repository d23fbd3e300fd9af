"""Inputs shared by several plans."""

from pyspark.sql import SparkSession

from linernotes.operators.class_reports import ClassTexts
from linernotes.operators.curation import curate_by_medians
from linernotes.operators.encoders import (
    SentenceEncoder,
    WordTableEncoder,
    plan_class_layout,
    encode_classes,
)
from linernotes.operators.vector_groups import ColocatedGroups, VectorGroups
from linernotes.sources.tables import ENCODER_WORD_DIMENSIONS, read_reviews, read_table

# Abbreviations that are common in music reviews.
ABBREVIATIONS = (
    "mr.",
    "mrs.",
    "ms.",
    "dr.",
    "st.",
    "vol.",
    "feat.",
    "vs.",
    "etc.",
    "e.g.",
    "i.e.",
)


def load_pretrained_encoder(spark: SparkSession, data_dir: str) -> WordTableEncoder:
    """Build an encoder from the word vectors in the ``encoder_words`` table."""
    return WordTableEncoder(
        read_table(spark, data_dir, "encoder_words"), ENCODER_WORD_DIMENSIONS
    )


def load_curated_classes(
    spark: SparkSession, data_dir: str, encoder: SentenceEncoder
) -> ColocatedGroups | VectorGroups:
    """Curate the reviews by median counts and return their sentence vectors, grouped by class."""
    reviews_df = read_reviews(spark, data_dir)
    curated_df, _ = curate_by_medians(reviews_df)
    if encoder.keeps_order:
        return ClassTexts.of(
            curated_df, encoder.dimensions, superset=reviews_df
        ).encoded(encoder)
    # Plan the layout on the uncurated reviews to avoid reading the bodies or running the joins.
    return encode_classes(
        curated_df, encoder, plan_class_layout(reviews_df, encoder.dimensions)
    )
