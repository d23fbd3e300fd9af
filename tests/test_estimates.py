"""Tests that compare approximate aggregates with their exact values."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from linernotes.operators import sketches
from linernotes.operators.pairs import compute_distance_quantiles
from linernotes.plans import activity, activity_sql, streams_sql, text_sql, vectors
from tests.support import (
    assert_rows_equal,
    create_df,
    measured,
    run_sql,
    load_unit_vectors,
    to_tuples,
)

QUANTILES = (0.1, 0.5, 0.9)


@pytest.fixture
def many_keys(spark):
    """Return reviews with more customers than a sketch can track, skewed toward low product IDs."""
    return spark.range(400_000, numPartitions=20).select(
        F.when(F.col("id") % 190 == 0, 7)
        .otherwise(F.col("id") + 100)
        .alias("customer_id"),
        F.lit("R").alias("review_id"),
        F.floor(20_000 * F.pow(F.col("id") / 400_000, 3))
        .cast("string")
        .alias("product_id"),
    )


def test_approx_profile_on_small_tables(spark, any_dir):
    exact = {
        row[0]: row[3]
        for row in to_tuples(run_sql(any_dir, streams_sql.REVIEW_PROFILE))
    }
    (row,) = activity.approx_profile(spark, any_dir).collect()
    assert row.n_reviews == exact["reviews"]
    assert row[1:3] == pytest.approx((exact["customers"], exact["products"]), rel=0.03)
    assert row[3:] == (exact["median_per_customer"], exact["median_per_product"])


def test_estimates_high_cardinality_profile_in_single_scan(spark, many_keys):
    with measured(spark) as metrics:
        (row,) = sketches.estimate_profile(many_keys).collect()
    assert row.n_reviews == metrics["records_read"] == 400_000
    counts = many_keys.groupBy("product_id").count().toArrow()["count"].to_numpy()
    assert row.n_customers == pytest.approx(397_895, rel=0.03)
    assert row.n_products == pytest.approx(len(counts), rel=0.03)
    assert row.median_per_customer == 1
    assert np.mean(counts < row.median_per_product) <= 0.51
    assert np.mean(counts > row.median_per_product) <= 0.51


def _assert_frequent_items(result_df, counts):
    total = sum(counts["customer"].values())
    reported = {(row.entity, row.entity_id): row for row in result_df.collect()}
    exact_counts = {
        (e, str(k)): n for e in counts for k, n in counts[e].items() if k is not None
    }
    assert {key for key, n in exact_counts.items() if n >= 0.005 * total} <= set(
        reported
    )
    for key, row in reported.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(row.estimated_count - exact_counts[key]) <= 0.001 * total
        assert row.total_reviews == total


def test_frequent_keys_on_small_tables(spark, any_dir):
    counts = {
        "customer": dict(
            to_tuples(run_sql(any_dir, activity_sql.REVIEWS_PER_CUSTOMER))
        ),
        "product": dict(to_tuples(run_sql(any_dir, activity_sql.REVIEWS_PER_PRODUCT))),
    }
    _assert_frequent_items(activity.approx_frequent_keys(spark, any_dir), counts)


def test_frequent_keys_when_cardinality_exceeds_sketch_capacity(many_keys):
    counts = {
        entity: dict(to_tuples(many_keys.groupBy(f"{entity}_id").count().toArrow()))
        for entity in ("customer", "product")
    }
    _assert_frequent_items(sketches.find_frequent_entities(many_keys), counts)


def test_length_quantiles(spark, any_dir):
    query = f"""
        SELECT product_id, list(n_sentences) FROM ({text_sql.SENTENCES_PER_REVIEW})
        WHERE product_id IS NOT NULL AND n_sentences IS NOT NULL GROUP BY product_id"""
    lengths_by_product = dict(to_tuples(run_sql(any_dir, query)))
    rows = activity.approx_review_length_quantiles(spark, any_dir).collect()
    assert {row[:2] for row in rows} == {
        (p, len(lengths)) for p, lengths in lengths_by_product.items()
    }
    for product, _, *estimates in rows:
        lengths = np.array(lengths_by_product[product])
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in lengths
            assert (
                np.mean(lengths < estimate) - 0.005
                <= q
                <= np.mean(lengths <= estimate) + 0.005
            )


def _assert_quantiles(estimates, unit_vectors, tolerance):
    distances = (1 - unit_vectors @ unit_vectors.T)[
        np.triu_indices(len(unit_vectors), 1)
    ]
    for q, estimate in zip(QUANTILES, estimates, strict=True):
        assert np.mean(distances < estimate - 1e-6) <= q + tolerance
        assert np.mean(distances < estimate + 1e-6) >= q - tolerance


def test_distance_quantiles_are_exact_for_small_groups(spark, any_dir):
    groups = {
        k: v
        for k, v in load_unit_vectors(any_dir).items()
        if None not in k and len(v) > 1
    }
    result_df = vectors.approx_pair_distance_quantiles(spark, any_dir)
    assert_rows_equal(
        result_df.select(result_df.columns[:3]),
        [(*k, len(v)) for k, v in groups.items()],
    )
    for row in result_df.collect():
        _assert_quantiles(
            row[3:], np.array(list(groups[row[:2]].values())), tolerance=1e-9
        )


def test_distance_quantiles_are_within_tolerance_for_large_group(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((3, 8))[np.sort(rng.integers(3, size=5000))]
    points += 0.3 * rng.standard_normal(points.shape)
    df = create_df(spark, enumerate(points.tolist()), "id int, vector array<double>")
    df = df.withColumn("g", F.lit("only"))
    (row,) = compute_distance_quantiles(df, ["g"], "id", 8).collect()
    assert row.n_usable == 5000
    _assert_quantiles(
        row[2:], points / np.linalg.norm(points, axis=1, keepdims=True), 0.01
    )
