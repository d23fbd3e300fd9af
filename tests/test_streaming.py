"""Test that streaming jobs match batch results across micro-batches, a crash and a restart."""

import random

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from linernotes.operators.activity import ActivityThresholds
from linernotes.operators.classes import assign_sentiment_classes
from linernotes.operators.curation import curate_by_medians
from linernotes.operators.encoders import HashedEncoder, ModelEncoder, encode_classes
from linernotes.operators.similarity import centers
from linernotes.plans import inputs_sql as sql
from linernotes.plans import streams_sql, vectors_sql
from linernotes.plans.inputs import load_curated_classes, load_pretrained_encoder
from linernotes.settings import BLOCK_VECTORS, BROADCAST_BYTES
from linernotes.sources.lines import stream_lines
from linernotes.sources.tables import read_reviews, stream_table
from linernotes.streaming.activity import RunningCuration, RunningProfile
from linernotes.streaming.distances import CenterDistanceScorer, RunningClassDistance
from linernotes.streaming.reviews import (
    ReviewUpsertJob,
    DailySentimentJob,
    FileIngestionJob,
)
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    create_df,
    measured,
    stop_at_commit,
)


def _replay_with_crash(job, table, landing_dir, failing_table):
    """Stream the rows in three batches, fail the second on commit to `failing_table`, then restart."""
    rows = awkward.generate_tables()[table]
    random.Random(1).shuffle(rows)
    table_dir = landing_dir / f"{table}.parquet"
    table_dir.mkdir()
    stream = stream_table(job.spark, str(landing_dir), table, files_per_batch=1)

    awkward.write_table(table_dir / "0.parquet", table, rows[0::3])
    assert not job.catch_up(stream).isEmpty()
    for batch_id in (1, 2):
        awkward.write_table(table_dir / f"{batch_id}.parquet", table, rows[batch_id::3])
    with stop_at_commit(f"/{failing_table}/"), pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    return job.catch_up(stream)


@pytest.mark.parametrize(
    ("job", "arguments", "table", "failing_table", "statement"),
    [
        (RunningProfile, (), "reviews", "profile", streams_sql.REVIEW_PROFILE),
        (
            RunningCuration,
            (ActivityThresholds(),),
            "reviews",
            "curated",
            streams_sql.CURATED_REVIEWS,
        ),
        (
            RunningCuration,
            (ActivityThresholds(2, 4),),
            "reviews",
            "held",
            sql.curated("reviews", "2", "4"),
        ),
        (ReviewUpsertJob, (), "review_feed", "reviews", streams_sql.CURRENT_REVIEWS),
        (DailySentimentJob, (), "review_feed", "days", streams_sql.DAILY_SENTIMENT),
        (
            RunningClassDistance,
            (512,),
            "sentence_vectors",
            "classes",
            vectors_sql.CLASS_AVERAGE_DISTANCES,
        ),
    ],
    ids=[
        "profile",
        "curation",
        "strict_curation",
        "current",
        "daily",
        "class_distance",
    ],
)
def test_streaming_result_matches_batch_result(
    spark, awkward_dir, tmp_path, job, arguments, table, failing_table, statement
):
    streaming_job = job(spark, str(tmp_path / "job"), *arguments)
    result = _replay_with_crash(streaming_job, table, tmp_path, failing_table)
    assert_matches_sql(result, awkward_dir, statement)


@pytest.mark.parametrize("is_curation", [True, False], ids=["curation", "profile"])
def test_small_batch_does_not_rescan_history(spark, tmp_path, is_curation):
    """Each product starts with one review. Later batches add a second review for a few products."""
    n_products = 30_000
    n_batches = 20 if is_curation else 3
    history = [(n, f"R{n}", f"P{n}", 5, "One. Two.", None) for n in range(n_products)]
    new_reviews = [
        (n, f"S{n}", f"P{n}", 1, "Three. Four.", None) for n in range(n_batches + 13)
    ]
    landing_dir = tmp_path / "reviews.parquet"
    job_dir = str(tmp_path / "job")
    landing_dir.mkdir()
    curation_job = RunningCuration(spark, job_dir, ActivityThresholds())
    job = curation_job if is_curation else RunningProfile(spark, job_dir)
    stream = stream_table(spark, str(tmp_path), "reviews", files_per_batch=1)
    earlier_batches = [history, *([row] for row in new_reviews[:-15])]
    last_batch = new_reviews[-15:]
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_id, rows in enumerate(earlier_batches):
            awkward.write_table(
                landing_dir / f"{batch_id:02d}.parquet", "reviews", rows
            )
        job.catch_up(stream)
        awkward.write_table(landing_dir / "last.parquet", "reviews", last_batch)
        with measured(spark) as metrics:
            result = job.catch_up(stream)
    assert 0 < metrics["records_read"] < n_products / 4

    if is_curation:
        assert_rows_equal(
            result, [row[:5] for row in history[: len(new_reviews)] + new_reviews]
        )
        assert job.held.read().count() == n_products - len(new_reviews)
        assert job.held.table.read().filter("review_id = 'R0'").isEmpty()
    else:
        profile = {
            row.metric: row.metric_value for row in result.filter("place = 1").collect()
        }
        assert (profile["reviews"], profile["products"]) == (
            n_products + len(new_reviews),
            n_products,
        )
        assert (profile["median_per_product"], profile["max_per_product"]) == (1, 2)


def test_distances_use_first_stored_centers(spark, awkward_dir, tmp_path):
    encoder = load_pretrained_encoder(spark, awkward_dir)
    job = CenterDistanceScorer(spark, str(tmp_path / "job"), encoder)
    centers_df = centers(load_curated_classes(spark, awkward_dir, encoder))
    job.fix_centers(centers_df)
    job.fix_centers(centers_df.limit(0))
    result = _replay_with_crash(job, "review_feed", tmp_path, "scores")
    assert_matches_sql(result, awkward_dir, streams_sql.DISTANCES_TO_CENTER)


@pytest.mark.parametrize("block", ["1", "4096"], ids=["some_large", "all_small"])
def test_centers_are_independent_of_block_size(spark, awkward_dir, block):
    encoder = load_pretrained_encoder(spark, awkward_dir)
    curated_df, _ = curate_by_medians(read_reviews(spark, awkward_dir))
    expected = centers(encode_classes(curated_df, encoder))
    config = {
        BLOCK_VECTORS.key: block,
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, config):
        classes = load_curated_classes(spark, awkward_dir, encoder)
        assert (classes.large is None) == (block != "1")
        assert_rows_equal(centers(classes), expected.collect())


def test_large_classes_are_not_recounted(spark, tmp_path):
    # Synthetic reviews, half of which belong to one product.
    reviews = [
        (n, f"R{n}", f"P{n % 2 * n}", 5, "Fine. Dull.", None) for n in range(400)
    ]
    awkward.write_table(tmp_path / "reviews.parquet", "reviews", reviews)
    with configured(spark, {BLOCK_VECTORS.key: "1"}), measured(spark) as metrics:
        classes = load_curated_classes(spark, str(tmp_path), HashedEncoder())
        assert classes.large is not None and centers(classes).count() == 201
    # One scan each for activity counts, class sizes, large classes and small classes.
    assert 0 < metrics["records_read"] < 4.5 * len(reviews)


def test_sizing_shards_before_curation_preserves_centers(
    spark, awkward_dir, large_scale
):
    curated_df, _ = curate_by_medians(read_reviews(spark, awkward_dir))
    expected = centers(encode_classes(curated_df, HashedEncoder())).drop("_shard")
    with configured(spark, {BLOCK_VECTORS.key: "1"}):
        classes = load_curated_classes(spark, awkward_dir, HashedEncoder())
        assert classes.large.layout.splits_keys
        assert_rows_equal(centers(classes), expected.collect())


def test_centers_size_is_computed_once_when_available(spark, tmp_path):
    n_centers = 500
    job = CenterDistanceScorer(spark, str(tmp_path), HashedEncoder(1))
    # A synthetic change record.
    schema = "change_id bigint, product_id string, sentiment string, review_body string"
    batch_df = create_df(spark, [(1, "P1", "positive", "Fine.")], schema)
    job.process(batch_df, 0)
    center_rows = [(f"P{n}", "positive", [1.0]) for n in range(n_centers)]
    job.fix_centers(
        create_df(
            spark,
            center_rows,
            "product_id string, sentiment string, unit array<double>",
        )
    )
    job.process(batch_df, 1)
    with measured(spark) as metrics:
        job.process(batch_df, 2)
    assert 0 < metrics["records_read"] < 2 * n_centers
    assert_rows_equal(job.read().select("distance"), [(None,), (0.0,), (0.0,)])


def test_sentence_vectors_are_not_shuffled_regardless_of_class_count(spark, tmp_path):
    # Synthetic reviews, and an encoder that returns incompressible random vectors.
    reviews = [(n, f"R{n}", f"P{n % 20}", 5, "Fine. " * 20, None) for n in range(200)]
    awkward.write_table(tmp_path / "reviews.parquet", "reviews", reviews)
    encoder = ModelEncoder(lambda: lambda texts: np.random.rand(len(texts), 64), 64)
    job = CenterDistanceScorer(spark, str(tmp_path / "job"), encoder)
    batch_df = assign_sentiment_classes(read_reviews(spark, str(tmp_path)))
    with configured(spark, {BROADCAST_BYTES.key: "1000"}), measured(spark) as metrics:
        job.fix_centers(centers(load_curated_classes(spark, str(tmp_path), encoder)))
        job.process(batch_df.withColumnRenamed("customer_id", "change_id"), 0)
    assert job.read().dropna().count() == 4000
    assert metrics["bytes_shuffled"] < 4000 * 64 * 8 / 4


def test_each_file_is_ingested_exactly_once(spark, awkward_dir, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = FileIngestionJob(spark, str(tmp_path / "job"))
    stream = stream_lines(spark, str(landing_dir), 2)
    lines = awkward.generate_tables()["review_lines"]

    def write_files(*names):
        for name in names:
            content = "".join(
                f"{text}\n" for file_name, _, text in lines if file_name == name
            )
            (landing_dir / name).write_text(content, encoding="utf-8")

    write_files("a.tsv")
    job.catch_up(stream)
    write_files("b c+%20é.tsv", "no_rating.tsv", "only_header.tsv")
    with stop_at_commit(), pytest.raises(StreamingQueryException):
        job.catch_up(stream)
    expected_sql = f"""
        SELECT file_name, {sql.REVIEW_COLUMNS} FROM {sql.RAW_LINES} WHERE file_name <> 'headless.tsv'"""
    assert_matches_sql(job.catch_up(stream), awkward_dir, expected_sql)
