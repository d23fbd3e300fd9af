"""Plans that run a streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from linernotes.folders import new_scratch_path
from linernotes.functions.splitters import STANDARD_SPLITTER, Splitter
from linernotes.operators.activity import ActivityThresholds
from linernotes.operators.similarity import centers
from linernotes.plans.inputs import load_curated_classes, load_pretrained_encoder
from linernotes.sources.tables import SENTENCE_VECTOR_DIMENSIONS, stream_table
from linernotes.streaming.activity import RunningCuration, RunningProfile
from linernotes.streaming.distances import CenterDistanceScorer, RunningClassDistance
from linernotes.streaming.reviews import ReviewUpsertJob, DailySentimentJob


def stream_profile(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain an exact corpus profile incrementally as reviews arrive."""
    job = RunningProfile(spark, folder or new_scratch_path(spark, "running-profile"))
    return job.catch_up(stream_table(spark, data_dir, "reviews"))


def stream_curation(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    thresholds: ActivityThresholds = ActivityThresholds(),
    splitter: Splitter = STANDARD_SPLITTER,
) -> DataFrame:
    """Emit each curated review as soon as its customer and product meet the activity thresholds."""
    folder = folder or new_scratch_path(spark, "running-curation")
    job = RunningCuration(spark, folder, thresholds, splitter)
    return job.catch_up(stream_table(spark, data_dir, "reviews"))


def stream_current_reviews(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the latest version of each review in the feed, handling late and duplicate changes."""
    job = ReviewUpsertJob(spark, folder or new_scratch_path(spark, "current-reviews"))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_daily_sentiment(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count new positive, negative and late-arriving reviews per product and day."""
    job = DailySentimentJob(spark, folder or new_scratch_path(spark, "daily-sentiment"))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))


def stream_class_distance(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain each class's exact average distance incrementally as sentence vectors arrive."""
    folder = folder or new_scratch_path(spark, "class-distance")
    job = RunningClassDistance(spark, folder, SENTENCE_VECTOR_DIMENSIONS)
    return job.catch_up(stream_table(spark, data_dir, "sentence_vectors"))


def stream_distance_to_center(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Score each incoming sentence by its distance to the class center, for novelty detection."""
    encoder = load_pretrained_encoder(spark, data_dir)
    job = CenterDistanceScorer(
        spark, folder or new_scratch_path(spark, "distance-to-center"), encoder
    )
    if not job.centers.exists:
        job.fix_centers(centers(load_curated_classes(spark, data_dir, encoder)))
    return job.catch_up(stream_table(spark, data_dir, "review_feed"))
