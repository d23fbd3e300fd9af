"""The four stages of the review study. Each reads an input path and returns a report.

Stages 3 and 4 analyse a single product. If no ``product_id`` is given, the most reviewed is used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linernotes import folders
from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.kernels.skip_gram import SkipGramConfig
from linernotes.models.word2vec import compute_class_distances, compare_seeds
from linernotes.operators.activity import Activity, ActivityThresholds
from linernotes.operators.classes import get_most_reviewed_product, get_product_classes
from linernotes.operators.curation import curate, rank_by_median_length
from linernotes.operators.encoders import (
    SentenceEncoder,
    get_class_sentences,
    encode_in_place,
)
from linernotes.operators.profile import profile
from linernotes.operators.sentences import get_training_sentences
from linernotes.operators.similarity import center_report
from linernotes.schema import CLASS_KEYS
from linernotes.sources.curated_tsv import (
    NULL_TEXT,
    read_curated_reviews,
    write_curated_reviews,
)
from linernotes.sources.raw_tsv import read_raw_reviews

SEEDS = (1, 2, 3, 4, 5)


def profile_files(
    spark: SparkSession, input_path: str, quoted: bool = False
) -> DataFrame:
    """Stage 1: report totals, median activity and the top customers and products in raw files."""
    return profile(Activity.of(read_raw_reviews(spark, input_path, quoted)).counts)


def curate_files(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    thresholds: ActivityThresholds,
    single_file: bool = False,
    splitter: Splitter = STANDARD_SPLITTER,
    quoted: bool = False,
) -> DataFrame:
    """Stage 2: filter the raw reviews and write the curated set to a new directory.

    Returns the top customers and products by median length of their curated reviews.
    """
    if folders.exists(spark, output_path):
        raise FileExistsError(f"The output folder already exists: {output_path}")
    curated_df = curate(
        read_raw_reviews(spark, input_path, quoted), thresholds, splitter=splitter
    )
    write_curated_reviews(curated_df, output_path, single_file)
    # Reading the output back is cheaper than recomputing it. Curated reviews always have a
    # product_id, so a null here means the id was literally the null marker string.
    written_df = read_curated_reviews(spark, output_path).fillna(
        {"product_id": NULL_TEXT}
    )
    return rank_by_median_length(written_df, splitter=splitter)


def run_encoder_similarity(
    spark: SparkSession,
    input_path: str,
    encoder: SentenceEncoder,
    product_id: str | None = None,
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Stage 3: report each curated class's average distance, centre and the centre's neighbours."""
    reviews = get_product_classes(
        read_curated_reviews(spark, input_path, product_id), product_id
    )
    return center_report(
        encode_in_place(get_class_sentences(reviews, splitter), encoder)
    )


def run_word2vec_similarity(
    spark: SparkSession,
    input_path: str,
    product_id: str | None = None,
    splitter: Splitter = STANDARD_SPLITTER,
    how: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Stage 4: train a Word2Vec model per curated class and report the class's average distance."""
    reviews = get_product_classes(
        read_curated_reviews(spark, input_path, product_id), product_id
    )
    return compute_class_distances(
        get_training_sentences(reviews, splitter), CLASS_KEYS, how
    )


def run_word2vec_seed_spread(
    spark: SparkSession,
    input_path: str,
    product_id: str | None = None,
    seeds: Sequence[int] = SEEDS,
    splitter: Splitter = STANDARD_SPLITTER,
    how: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Run stage 4 with several seeds to check whether class differences exceed training noise."""
    if product_id is None:
        product_id = get_most_reviewed_product(read_curated_reviews(spark, input_path))
    reviews = get_product_classes(
        read_curated_reviews(spark, input_path, product_id), product_id
    )
    per_seed_df = compare_seeds(get_training_sentences(reviews, splitter), seeds, how)
    product_id_col = F.lit(product_id).cast("string").alias("product_id")
    return per_seed_df.select(product_id_col, "*").dropna(subset="product_id")
