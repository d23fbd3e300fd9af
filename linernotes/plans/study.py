"""Plans that run the study's four stages, alone or end to end, on raw and curated line tables."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from linernotes.folders import new_scratch_path
from linernotes.jobs import stages
from linernotes.jobs.study import Study
from linernotes.kernels.skip_gram import SkipGramConfig
from linernotes.operators.activity import ActivityThresholds
from linernotes.operators.curation import curate, rank_by_median_length
from linernotes.operators.encoders import SentenceEncoder
from linernotes.plans.inputs import load_pretrained_encoder
from linernotes.sources.lines import read_lines
from linernotes.sources.raw_tsv import read_raw_reviews
from linernotes.sources.tables import table_path

logger = logging.getLogger(__name__)


def profile_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw corpus: its size, median review counts, and top customers and products."""
    return stages.profile_files(spark, table_path(data_dir, "review_lines"))


def curate_reviews(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    thresholds: ActivityThresholds = ActivityThresholds(),
) -> DataFrame:
    """Curate the raw files and return the output lines.

    The customer and product review length rankings are written to a sibling directory.
    """
    output_path = folder or new_scratch_path(spark, "curated")
    rankings = stages.curate_files(
        spark, table_path(data_dir, "review_lines"), output_path, thresholds
    )
    rankings_path = f"{output_path.rstrip('/')}-longest"
    rankings.write.parquet(rankings_path)
    logger.info(
        "The customers and products with the longest reviews are in %s", rankings_path
    )
    return read_lines(spark, output_path).select("line_text")


def longest_review_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers and top ten products by median curated review length."""
    reviews = read_raw_reviews(spark, table_path(data_dir, "review_lines"))
    return rank_by_median_length(curate(reviews, ActivityThresholds()))


def sentence_similarity_report(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    encoder: SentenceEncoder | None = None,
) -> DataFrame:
    """Report the average distance and most representative sentences per class of one product."""
    encoder = encoder or load_pretrained_encoder(spark, data_dir)
    curated_path = table_path(data_dir, "curated_lines")
    return stages.run_encoder_similarity(spark, curated_path, encoder, product_id)


def word2vec_similarity_report(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    how: SkipGramConfig = SkipGramConfig(),
) -> DataFrame:
    """Report the average distance per class of one product, training a Word2Vec model per class."""
    curated_path = table_path(data_dir, "curated_lines")
    return stages.run_word2vec_similarity(spark, curated_path, product_id, how=how)


def word2vec_seed_spread(
    spark: SparkSession,
    data_dir: str,
    product_id: str | None = None,
    seeds: Sequence[int] = stages.SEEDS,
) -> DataFrame:
    """Repeat the Word2Vec report across seeds to separate class differences from training noise."""
    curated_path = table_path(data_dir, "curated_lines")
    return stages.run_word2vec_seed_spread(spark, curated_path, product_id, seeds)


def review_study_end_to_end(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all four stages from the raw files and summarize the most reviewed product."""
    raw_path = table_path(data_dir, "review_lines")
    folder = folder or new_scratch_path(spark, "study")
    return Study(
        spark, raw_path, folder, load_pretrained_encoder(spark, data_dir)
    ).run()
