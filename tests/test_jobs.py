"""Tests for batch job idempotency, crash recovery and incremental updates."""

from collections import Counter
from contextlib import suppress
from functools import partial
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from linernotes.functions.splitters import STANDARD_SPLITTER, AbbreviationSplitter
from linernotes.jobs import stages
from linernotes.jobs.loading import load_with_quarantine, publish_curated
from linernotes.jobs.refresh import ClassDistances, CuratedTable
from linernotes.jobs.review_store import ReviewStore
from linernotes.jobs.study import Study
from linernotes.jobs.vector_store import VectorStore
from linernotes.models.boundaries import MODEL_SCHEMA, BoundaryModel
from linernotes.operators.activity import ActivityThresholds
from linernotes.operators.curation import curate_by_medians
from linernotes.operators.encoders import HashedEncoder, ModelEncoder, embed
from linernotes.operators.sentences import with_sentence_text
from linernotes.plans import inputs_sql as sql
from linernotes.plans import storage, storage_sql, study, study_sql
from linernotes.plans.inputs import load_pretrained_encoder
from linernotes.scaling.blocks import get_task_count
from linernotes.schema import REVIEW_SCHEMA
from linernotes.sources.buckets import read_buckets, write_buckets
from linernotes.sources.commits import commit
from linernotes.sources.tables import read_reviews, read_table, table_path
from tests import awkward
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    configured,
    create_df,
    measured,
    stop_at_commit,
)


class CountingEncoder:
    """Encoder wrapper that records the number of sentences passed to each call."""

    def __init__(self, encoder):
        self.encoder = encoder
        self.dimensions = encoder.dimensions
        self.calls = []

    def encode(self, sentences):
        self.calls.append(sentences.count())
        return self.encoder.encode(sentences)


@pytest.fixture
def encoder(spark, awkward_dir):
    return CountingEncoder(load_pretrained_encoder(spark, awkward_dir))


def test_study_resumes_from_first_incomplete_stage(
    spark, awkward_dir, encoder, tmp_path, monkeypatch
):
    raw_path = table_path(awkward_dir, "review_lines")
    for name in ("profile_files", "curate_files"):
        monkeypatch.setattr(stages, name, Mock(wraps=getattr(stages, name)))
    with stop_at_commit("/curation/"), pytest.raises(SimulatedCrash):
        Study(spark, raw_path, str(tmp_path), encoder).run()
    (uncommitted_dir,) = tmp_path.glob("curation/*/lines")
    (uncommitted_dir / "part-stray").write_text("1\tSTRAY\tHOT\t5\tNever. Read.\n")

    for _ in range(2):
        summary = (
            Study(spark, raw_path, str(tmp_path), encoder)
            .run()
            .drop("word2vec_avg_distance")
        )
        assert_matches_sql(summary, awkward_dir, study_sql.STUDY_DETERMINISTIC_METRICS)
    assert (stages.profile_files.call_count, stages.curate_files.call_count) == (1, 2)
    assert len(encoder.calls) == 1
    with pytest.raises(FileExistsError):
        Study(spark, raw_path, str(tmp_path), encoder, product_id="P1").run()


def test_load_with_quarantine_is_idempotent(spark, awkward_dir, tmp_path):
    raw_path = table_path(awkward_dir, "review_lines")
    first_run = [
        df.collect() for df in load_with_quarantine(spark, raw_path, str(tmp_path))
    ]
    for df, rows in zip(
        load_with_quarantine(spark, raw_path, str(tmp_path)), first_run
    ):
        assert_rows_equal(df, rows)
    loaded, quarantined = first_run
    assert max(Counter(row.review_id for row in loaded).values()) == 1
    assert {row[:3] for row in quarantined} <= set(
        spark.read.parquet(raw_path).collect()
    )


def test_republishing_overwrites_table(spark, awkward_dir, tmp_path):
    for _ in range(2):
        published, _ = publish_curated(read_reviews(spark, awkward_dir), str(tmp_path))
    assert_matches_sql(published, awkward_dir, storage_sql.CURATED_BY_MEDIANS)


def test_curation_always_writes_rankings(spark, awkward_dir, tmp_path):
    study.curate_reviews(spark, awkward_dir, str(tmp_path / "out"))
    rankings = spark.read.parquet(str(tmp_path / "out-longest"))
    assert_matches_sql(rankings, awkward_dir, study_sql.LONGEST_REVIEW_RANKINGS)


def test_resumed_encoding_skips_committed_batches(
    spark, awkward_dir, encoder, tmp_path
):
    curated, _ = curate_by_medians(read_reviews(spark, awkward_dir))
    store = VectorStore(spark, str(tmp_path))
    with stop_at_commit(nth=3), pytest.raises(SimulatedCrash):
        store.add(curated, encoder, reviews_per_commit=40)
    n_uncommitted = encoder.calls[-1]
    for _ in range(2):
        store.add(curated, encoder)
        assert_matches_sql(
            store.read(), awkward_dir, storage_sql.KEYED_SENTENCE_VECTORS
        )
    assert sum(encoder.calls) == store.read().count() + n_uncommitted


@pytest.mark.parametrize("is_trained", [False, True])
def test_migration_is_atomic_and_encodes_only_changed_sentences(
    spark, encoder, tmp_path, is_trained
):
    # Synthetic reviews. Two share an id, and the first of those is too short after re-splitting.
    bodies = [
        ("A", "Love it. Dr. Vel sings. Up."),
        ("B", "Dr. Ko."),
        ("B", "Great. Mix."),
    ]
    reviews = create_df(
        spark,
        [(1, review_id, "P", 5, body) for review_id, body in bodies],
        REVIEW_SCHEMA,
    )
    boundary_model = BoundaryModel(
        create_df(spark, [("dr", True, False)], MODEL_SCHEMA)
    )
    splitter = boundary_model if is_trained else AbbreviationSplitter(["dr."])
    curated = splitter.long_enough(reviews)
    store = VectorStore(spark, str(tmp_path))
    store.add(reviews, encoder)
    original_rows = store.read().collect()
    with stop_at_commit(f"{tmp_path}/_commits"), pytest.raises(SimulatedCrash):
        store.migrate(curated, encoder, splitter)
    assert store.splitter == STANDARD_SPLITTER
    assert_rows_equal(store.read(), original_rows)

    for _ in range(2):
        store.migrate(curated, encoder, splitter)
    assert encoder.calls == [6, 3, 3]
    resolved = VectorStore(spark, str(tmp_path)).with_text(curated)
    assert_rows_equal(
        resolved.drop("product_id", "star_rating", "vector"),
        [
            ("A,1", "Love it.", 1, 1),
            ("A,2", "Dr. Vel sings.", 2, 3),
            ("A,3", "Up.", 4, 4),
            ("B,1", "Great.", None, None),
            ("B,2", "Mix.", None, None),
        ],
    )
    lookup_result = with_sentence_text(store.read(), curated, store.splitter)
    text_columns = ["sentence_key", "sentence"]
    assert_rows_equal(lookup_result[text_columns], resolved[text_columns].collect())
    with pytest.raises(FileExistsError):
        store.add(reviews, encoder)


def test_migration_does_not_shuffle_or_rewrite_unchanged_vectors(spark, tmp_path):
    # Synthetic reviews. The encoder returns random vectors so that they do not compress.
    bodies = [
        "Dr. Vel sings. " * (n % 10 == 0) + "One. Two. Three." for n in range(1000)
    ]
    reviews = create_df(
        spark, [(1, f"R{n}", "P", 5, b) for n, b in enumerate(bodies)], REVIEW_SCHEMA
    )
    encoder = ModelEncoder(lambda: lambda texts: np.random.rand(len(texts), 256), 256)
    store = VectorStore(spark, str(tmp_path))

    def get_stored_bytes():
        return sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        store.add(reviews, encoder, reviews_per_commit=500)
        initial_bytes = get_stored_bytes()
        with measured(spark) as metrics:
            store.migrate(reviews, encoder, AbbreviationSplitter(["dr."]))
            assert store.with_text(reviews).toArrow().num_rows == 3100
    assert metrics["bytes_shuffled"] < initial_bytes / 10
    assert get_stored_bytes() < 1.2 * initial_bytes


def test_migration_scans_reviews_four_times_and_stored_vectors_once(spark, tmp_path):
    # Synthetic reviews.
    n_reviews, n_sentences = 200, 200 * 20
    reviews = [(n, f"R{n}", "P", 5, "Fine. " * 20, None) for n in range(n_reviews)]
    tables = {"reviews": reviews, "encoder_words": [("fine", [1.0] * 32)]}
    data_dir = awkward.write_tables(tmp_path, tables)
    with measured(spark) as metrics:
        migrated = storage.migrate_sentence_store(
            spark, data_dir, str(tmp_path / "store")
        )
        assert migrated.toArrow().num_rows == n_sentences
    # The store's review list is also scanned once, and its position mappings twice.
    assert metrics["records_read"] < (4 + 1 + 2) * n_reviews + n_sentences + 20


def test_text_saved_by_migration_matches_source_reviews(spark, tmp_path, either_scale):
    # Synthetic reviews: edge-case bodies, a duplicate row, a duplicate id and a null id.
    bodies = [(f"R,{n}", body) for n, body in enumerate(awkward.EDGE_CASE_BODIES)]
    bodies += [
        ("A", "Dr. Vel. Up."),
        ("A", "Dr. Vel. Up."),
        ("A", None),
        (None, "No. Id."),
    ]
    reviews = create_df(
        spark,
        [(1, review_id, None, None, body) for review_id, body in bodies],
        REVIEW_SCHEMA,
    )
    store = VectorStore(spark, str(tmp_path))
    encoder = HashedEncoder()
    splitter = AbbreviationSplitter(["dr."])
    store.add(reviews.filter(F.col("review_id") != "R,7"), encoder)
    assert [store.migrate(reviews, encoder, splitter) for _ in range(2)] == [
        True,
        False,
    ]
    expected = store.with_text(reviews).collect()
    assert expected and all(row.sentence for row in expected)
    assert_rows_equal(store.with_text(None), expected)


def test_add_skips_reviews_stored_in_unpartitioned_commit(spark, tmp_path):
    # Synthetic reviews.
    reviews = create_df(
        spark,
        [(1, review_id, "P", 5, "Up. Down.") for review_id in "AB"],
        REVIEW_SCHEMA,
    )
    store = VectorStore(spark, str(tmp_path))
    encoder = CountingEncoder(HashedEncoder())
    existing_review = reviews.filter("review_id = 'A'").withColumn(
        "body_hash", F.xxhash64("review_body")
    )
    sentence_key = F.concat_ws(",", "review_id", "sentence_pos")
    vectors_df = embed(existing_review, HashedEncoder()).withColumn(
        "sentence_key", sentence_key
    )
    write_fn = partial(write_buckets, vectors_df, key="review_id", n_buckets=3)
    commit(spark, store.path, 0, "delta", write_fn, "standard-3")
    store.add(reviews, encoder)
    assert encoder.calls == [2]
    assert_rows_equal(
        store.read().select("sentence_key"), [("A,1",), ("A,2",), ("B,1",), ("B,2",)]
    )


@pytest.mark.parametrize("is_bucketed", [True, False])
def test_store_supports_migration_append_and_reverse_migration(
    spark, tmp_path, is_bucketed
):
    # Synthetic reviews.
    bodies = {
        "A,1": "Dr. Vel sings. Up. Down.",
        "B": "Ask Dr. Ko. Now.",
        "C": "Gone. Soon.",
    }
    reviews = create_df(
        spark, [(1, k, "P", 5, body) for k, body in bodies.items()], REVIEW_SCHEMA
    )
    initial_df, final_df = (
        reviews.filter(F.col("review_id") != review_id) for review_id in "BC"
    )
    store = VectorStore(spark, str(tmp_path / "it's 100% new"))
    encoder = HashedEncoder()
    sentence_key = F.concat_ws(",", "review_id", "sentence_pos").alias("sentence_key")
    if is_bucketed:
        for review_id in ("A,1", "C"):
            store.add(initial_df.filter(F.col("review_id") == review_id), encoder)
    else:
        vectors_df = embed(
            initial_df.withColumn("body_hash", F.xxhash64("review_body")), encoder
        )
        commit(
            spark,
            store.path,
            0,
            "delta",
            vectors_df.select("*", sentence_key).write.parquet,
            "standard",
        )
    assert store.with_text(initial_df).count() == 6
    store.migrate(initial_df, encoder, AbbreviationSplitter(["dr."]))
    with configured(
        spark, {"spark.sql.shuffle.partitions": str(get_task_count(spark) + 1)}
    ):
        store.add(final_df, encoder, store.splitter)
    store.migrate(final_df, encoder, STANDARD_SPLITTER)

    resolved = store.with_text(final_df)
    expected = embed(final_df, encoder).select(sentence_key, "sentence", "vector")
    assert_rows_equal(resolved[expected.columns], expected.collect())
    old_positions = {
        "A,1,1": 1,
        "A,1,2": 1,
        "A,1,3": 2,
        "A,1,4": 3,
        "B,1": 1,
        "B,2": 1,
        "B,3": 2,
    }
    assert_rows_equal(
        resolved["sentence_key", "old_first_pos", "old_last_pos"],
        [(key, position, position) for key, position in old_positions.items()],
    )


def test_union_of_bucketed_directories_can_be_joined(spark, tmp_path):
    paths = [str(tmp_path / name) for name in "ab"]
    for start, path in enumerate(paths):
        write_buckets(spark.range(start, 40, 2), path, "id", 3)
    even_df, odd_df = (
        read_buckets(spark, path, "id bigint", "id", 3) for path in paths
    )
    right_df = spark.range(40).repartition(3, "id").withColumn("twice", F.col("id") * 2)
    joined = even_df.union(odd_df).join(right_df.hint("merge"), "id", "left")
    assert_rows_equal(joined, [(n, 2 * n) for n in range(40)])
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (storage.refresh_curated_reviews, storage_sql.CURATION_DELTAS),
        (storage.refresh_class_distances, storage_sql.CLASS_DISTANCES_BEFORE_AND_AFTER),
        (storage.migrate_sentence_store, storage_sql.MIGRATED_SENTENCE_VECTORS),
    ],
    ids=["curated", "distances", "migration"],
)
def test_plan_recovers_from_crash_at_every_commit_and_is_idempotent(
    spark, awkward_dir, tmp_path, plan, statement
):
    result = None
    for n_crashes in range(6):
        # Each run completes one more commit before crashing.
        with stop_at_commit(nth=2 if n_crashes else 1), suppress(SimulatedCrash):
            result = plan(spark, awkward_dir, str(tmp_path))
            break
    assert result is not None and n_crashes >= 3
    assert_matches_sql(result, awkward_dir, statement)
    commits = set(tmp_path.rglob("_commits/*"))
    assert_matches_sql(plan(spark, awkward_dir, str(tmp_path)), awkward_dir, statement)
    assert set(tmp_path.rglob("_commits/*")) == commits


def test_derived_tables_refresh_incrementally_from_batched_feed(
    spark, awkward_dir, encoder, tmp_path
):
    store = ReviewStore(spark, str(tmp_path / "reviews"))
    curated = CuratedTable(store, str(tmp_path / "curated"), ActivityThresholds(2, 3))
    distances = ClassDistances(store, str(tmp_path / "distances"), encoder)
    feed = read_table(spark, awkward_dir, "review_feed")
    batches = [
        feed.filter(F.col("change_id") % 3 == remainder) for remainder in (2, 0, 1)
    ]

    store.initialize(read_reviews(spark, awkward_dir))
    with stop_at_commit(), pytest.raises(SimulatedCrash):
        store.merge(feed)
    for pending_batches in ([batches[0]], batches[1:], [feed]):
        store.initialize(read_reviews(spark, awkward_dir))
        for batch in pending_batches:
            store.merge(batch)
        curated.refresh()
        distances.refresh()

    assert_matches_sql(store.read(), awkward_dir, storage_sql.MERGED_REVIEWS)
    expected_sql = f"SELECT * FROM {sql.curated(sql.MERGED_REVIEWS, '2', '3')}"
    assert_matches_sql(curated.read(), awkward_dir, expected_sql)
    expected_sql = f"""
        SELECT {sql.CLASS_KEYS}, n_after AS n_sentences, avg_after AS avg_distance
        FROM ({storage_sql.CLASS_DISTANCES_BEFORE_AND_AFTER}) WHERE n_after > 0"""
    assert_matches_sql(distances.read(), awkward_dir, expected_sql)
    assert_rows_equal(curated.changes(store.version), [])
    assert encoder.calls[-1] == 0
