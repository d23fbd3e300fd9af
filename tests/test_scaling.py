"""Tests for skew handling, broadcast size limits and physical plan scalability."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from linernotes.operators import class_reports, neighbours
from linernotes.operators.class_reports import ClassTexts
from linernotes.operators.encoders import HashedEncoder
from linernotes.operators.similarity import with_centrality
from linernotes.operators.vector_groups import VectorGroups, deduplicate_by_id
from linernotes.plans import (
    activity,
    encoded,
    encoded_sql,
    text,
    text_sql,
    vectors,
    vectors_sql,
)
from linernotes.plans.inputs import load_pretrained_encoder
from linernotes.scaling.blocks import get_task_count
from linernotes.scaling.materialize import cached
from linernotes.scaling.ranking import (
    first_per_group,
    row_number_per_group,
    top_k_per_group,
)
from linernotes.scaling.skew import (
    MAX_PARTITIONS,
    Lookup,
    ShardLayout,
    find_oversized_keys,
)
from linernotes.settings import BLOCK_VECTORS, BROADCAST_BYTES, SPREAD_BYTES
from linernotes.sources.tables import read_reviews
from tests import awkward
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    configured,
    create_df,
    measured,
    physical_plan,
)

N_ROWS = 60_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with a third of its rows on one hot key and a few on each other key."""
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.floor(F.col("id") / 10))
    return spark.range(N_ROWS, numPartitions=64).withColumn("key", key)


def _task_skew_ratio(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) * len(sizes) / sum(sizes)


def test_only_hot_key_is_split_across_partitions(skewed):
    layout = ShardLayout.measure(skewed, ["key"], rows_per_task=N_ROWS // 16)
    sharded = layout.scatter(skewed, "id")
    assert _task_skew_ratio(sharded) < 1.5
    partitions_per_key = (
        sharded.select("key", F.spark_partition_id()).distinct().groupBy("key").count()
    )
    assert_rows_equal(partitions_per_key.filter("count > 1").select("key"), [(-1,)])


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_over_broadcast_limit_matches_plain_join(spark, skewed, how):
    lookup_df = spark.range(-1, 3000, 2).select(
        F.col("id").alias("key"), F.lit("x").alias("label")
    )
    df = skewed.select("key")
    with configured(spark, {BROADCAST_BYTES.key: "1000"}):
        joined = Lookup.of(lookup_df).join_onto(df, ["key"], how)
    assert "Broadcast" not in physical_plan(joined)
    assert _task_skew_ratio(joined) < 2
    expected = df.join(lookup_df, "key", how)
    columns = joined.columns
    assert_rows_equal(
        joined.groupBy(columns).count(), expected.groupBy(columns).count().collect()
    )


def test_lookup_size_is_estimated_from_column_values(spark):
    row = ("k", ["x" * 5000] * 2, [0.5] * 1000)
    wide_df = create_df(
        spark, [row], "key string, texts array<string>, vector array<double>"
    )
    assert 18_000 < Lookup.of_stored(wide_df).n_bytes < 19_000


@pytest.mark.parametrize(
    ("limit", "expected"), [(10, [(-1, N_ROWS // 3)]), (N_ROWS // 3, [])]
)
def test_find_oversized_keys_returns_keys_and_total(skewed, limit, expected):
    oversized, total = find_oversized_keys(
        skewed.groupBy("key").count(), F.col("count"), limit
    )
    assert total == N_ROWS and oversized.is_empty == (not expected)
    assert_rows_equal(oversized.rows, expected)


def test_task_count_is_clamped_between_parallelism_and_max_partitions(spark):
    assert get_task_count(spark, 0.1) >= spark.sparkContext.defaultParallelism
    assert [get_task_count(spark, n) for n in (999.5, 1e9)] == [1000, MAX_PARTITIONS]


def test_class_report_task_count_scales_with_text_size(spark, monkeypatch):
    monkeypatch.setattr(class_reports, "_TEXT_BYTES_PER_TASK", 10)
    schema = "product_id string, star_rating int, review_body string"
    reviews = create_df(spark, [("P", 5, "x" * 4000), ("Q", 1, "x" * 1000)], schema)
    assert ClassTexts.of(reviews, 32).n_tasks == 500


def test_neighbour_search_task_count_scales_with_vector_count(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "VALUES_PER_TASK", 20)
    n_tasks = get_task_count(spark) + 3
    df = spark.range(10 * n_tasks).withColumn(
        "vector", F.array(F.sin("id"), F.cos("id"))
    )
    neighbours_df = neighbours.find_nearest_neighbours(df, [], "id", 2, k=1)
    assert neighbours_df.rdd.getNumPartitions() == n_tasks


def test_range_partitioned_row_number_matches_window_function(skewed):
    df = skewed.filter("id < 5000")
    order_by = [F.hash("id") % 100, F.col("id")]
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(*order_by))
    assert_rows_equal(
        row_number_per_group(df, ["key"], order_by, partitions=13).select(
            "id", "place"
        ),
        df.select("id", row_number).collect(),
    )


def test_first_per_group_sorts_nulls_last(spark):
    rows = [(1, None, 1), (1, "b", None), (1, "b", 2), (2, None, 3)]
    df = create_df(spark, rows, "k int, a string, b int")
    assert_rows_equal(
        first_per_group(df, ["k"], ["a", "b"]), [(1, "b", 2), (2, None, 3)]
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "3, Partial" in physical_plan(top_k_per_group(skewed, ["key"], ["id"], 3))


def test_cached_vector_groups_shuffle_only_their_sums(skewed, either_scale):
    df = skewed.withColumn("vector", F.array(F.sin("id"), F.cos("id")))
    with VectorGroups.of(df, ["key"], ["id"], 2).cached() as groups:
        plan = physical_plan(with_centrality(groups))
    assert "Exchange" not in plan[: plan.index("InMemoryTableScan")]


def test_cached_unpersists_on_exception(skewed):
    with pytest.raises(KeyError), cached(skewed):
        raise KeyError
    assert not skewed.storageLevel.useMemory


def test_profile_by_year_prunes_review_body_column(spark, sample_dir):
    assert "review_body" not in physical_plan(
        activity.profile_by_year(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "plan",
    [
        text.tokenized_class_sentences,
        text.sentiment_vocabulary,
        vectors.class_avg_distance,
    ],
)
def test_text_and_class_average_plans_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, plan
):
    plan_text = physical_plan(plan(spark, sample_dir))
    assert not any(
        operator in plan_text
        for operator in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("limit", ["67108864", "960"])
def test_deduplication_avoids_shuffling_unique_rows(spark, limit):
    key = F.when(F.col("id") % 100 == 0, F.col("id") + 1).otherwise(F.col("id"))
    vector = F.transform(
        F.sequence(F.lit(1), F.lit(200)), lambda i: F.sin(i * F.col("key"))
    )
    df = spark.range(5000).select(key.alias("key")).withColumn("vector", vector)
    with configured(spark, {BROADCAST_BYTES.key: limit}), measured(spark) as metrics:
        keys = deduplicate_by_id(df, "key").toArrow()["key"].to_pylist()
    assert sorted(keys) == [n for n in range(5000) if n % 100]
    assert metrics["bytes_shuffled"] < 5000 * 200 * 8 / 10


def test_table_with_enough_parallelism_is_aggregated_without_repartition(
    spark, any_dir
):
    with configured(spark, {SPREAD_BYTES.key: "0"}):
        averages = vectors.class_avg_distance(spark, any_dir)
    assert "REPARTITION" not in physical_plan(averages)
    assert_matches_sql(averages, any_dir, vectors_sql.CLASS_AVERAGE_DISTANCES)


def test_class_reports_shuffle_text_but_not_vectors(spark, sample_dir):
    encoder = HashedEncoder()
    report = ClassTexts.of(read_reviews(spark, sample_dir), 64).center_report(encoder)
    after_encoding, encoding_node, _ = physical_plan(report).partition(
        "ArrowEvalPython"
    )
    assert encoding_node and "Exchange" not in after_encoding


def test_report_for_oversized_class_matches_reference_sql(spark, awkward_dir):
    limits = {
        BLOCK_VECTORS.key: "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, limits):
        assert ClassTexts.of(read_reviews(spark, awkward_dir), 32).large is not None
        report = encoded.similarity_report_all_products(spark, awkward_dir)
        assert_matches_sql(report, awkward_dir, encoded_sql.ALL_PRODUCTS_REPORT)


def test_encoder_comparison_shares_review_scans(spark, tmp_path):
    # Synthetic reviews, half of which belong to one product.
    reviews = [
        (n, f"R{n}", f"P{n % 2 * n}", 5, "Fine. Dull.", None) for n in range(400)
    ]
    tables = {"reviews": reviews, "encoder_words": [("fine", [1.0] * 32)]}
    data_dir = awkward.write_tables(tmp_path, tables)
    with configured(spark, {BLOCK_VECTORS.key: "1"}), measured(spark) as metrics:
        assert encoded.encoder_comparison(spark, data_dir).toArrow().num_rows == 201
    # One scan each for the class sizes, the large classes and the small classes.
    assert 0 < metrics["records_read"] < 3.5 * len(reviews)


@pytest.mark.parametrize("block", ["0", "4096"], ids=["all_large", "all_small"])
def test_encoder_comparison_handles_classes_without_center(spark, tmp_path, block):
    # Synthetic reviews: no tokens, out-of-vocabulary words, duplicates, too short, and nulls.
    bodies = [
        ("MUTE", "??? !!!"),
        ("ODD", "Zzz. Zzz!"),
        ("TWICE", "Fine."),
        ("TWICE", "Fine."),
    ]
    bodies += [
        ("ONE", "Fine."),
        ("ONE", None),
        ("ONE", " "),
        ("NULL", None),
        (None, "Fine. Fine."),
    ]
    reviews = [(None, None, product_id, 5, body, None) for product_id, body in bodies]
    tables = {"reviews": reviews, "encoder_words": [("fine", [1.0] * 32)]}
    with configured(spark, {BLOCK_VECTORS.key: block}):
        comparison = encoded.encoder_comparison(
            spark, awkward.write_tables(tmp_path, tables)
        )
    same_center = {"MUTE": None, "ODD": None, "TWICE": True}
    assert_rows_equal(
        comparison,
        [(p, "positive", 2, 0.0, 0.0, same) for p, same in same_center.items()],
    )


@pytest.mark.parametrize(
    "limit", ["67108864", "3000"], ids=["words_copied", "words_joined"]
)
def test_encoder_comparison_for_oversized_class_matches_reference_sql(
    spark, awkward_dir, limit
):
    limits = {
        BLOCK_VECTORS.key: "3",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with configured(spark, limits | {BROADCAST_BYTES.key: limit}):
        comparison = encoded.encoder_comparison(spark, awkward_dir)
        assert_matches_sql(comparison, awkward_dir, encoded_sql.ENCODER_COMPARISON)


def test_broadcasting_only_frequent_words_produces_same_vectors(spark, awkward_dir):
    with configured(spark, {BROADCAST_BYTES.key: "3000"}):
        assert not load_pretrained_encoder(spark, awkward_dir).keeps_order
        embeddings = text.embed_sentences(spark, awkward_dir)
    assert "regexp_replace" not in physical_plan(embeddings)
    assert_matches_sql(embeddings, awkward_dir, text_sql.PRETRAINED_SENTENCE_VECTORS)
