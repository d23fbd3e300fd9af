"""Tests for profiling and curation on a table small enough to verify by hand."""

import pytest

from linernotes.operators import curation, profile
from linernotes.operators.activity import Activity, ActivityThresholds
from linernotes.schema import REVIEW_SCHEMA
from tests.support import assert_rows_equal, create_df

# Synthetic test data.
REVIEWS = [
    (1, "R01", "A", 5, "Great album. Love it. Buy it."),
    (1, "R02", "A", 4, "Great album. Fine songs."),
    (1, "R03", "B", 1, "Bad. Dull. Flat. Slow. Weak. Loud. Long."),
    (2, "R04", "A", 2, "Poor mix. Skip it."),
    (2, "R05", "A", 1, "Awful! ???"),
    (2, "R06", "B", 5, None),
    (3, "R07", "A", 3, "It is fine. Not more."),
    (3, "R08", "B", 4, "One sentence only."),
    (3, "R09", "C", 5, "Rare disc. Good find."),
    (4, "R10", "A", 5, "Café don't hip-hop_2! Yes."),
    (None, "R11", "B", 5, "No author. Still here."),
]


@pytest.fixture
def reviews(spark):
    return create_df(spark, REVIEWS, REVIEW_SCHEMA)


def test_profile(reviews):
    assert_rows_equal(
        profile.profile(Activity.of(reviews).counts, k=2),
        [
            ("reviews", 1, None, 11.0),
            ("customers", 1, None, 4.0),
            ("products", 1, None, 3.0),
            ("median_per_customer", 1, None, 3.0),
            ("median_per_product", 1, None, 4.0),
            ("max_per_customer", 1, "1", 3.0),
            ("top_customers", 1, "1", 3.0),
            ("top_customers", 2, "2", 3.0),
            ("max_per_product", 1, "A", 6.0),
            ("top_products", 1, "A", 6.0),
            ("top_products", 2, "B", 4.0),
        ],
    )


def test_customer_and_product_filters_use_unfiltered_counts(reviews):
    curated_df, thresholds = curation.curate_by_medians(reviews)
    assert thresholds == ActivityThresholds(3, 4)
    assert_rows_equal(curated_df, [REVIEWS[n] for n in (0, 1, 2, 3, 4, 6)])


def test_length_ranking_uses_exact_medians(reviews):
    assert_rows_equal(
        curation.rank_by_median_length(
            curation.curate(reviews, ActivityThresholds(3, 5)), k=1
        ),
        [("customer", 1, "1", 2.5), ("product", 1, "A", 2.0)],
    )


def test_activity_core_prunes_chain_and_keeps_cycle(spark):
    chain = [(n // 2, f"R{n}", f"P{(n + 1) // 2}") for n in range(14)]
    cycle = [(customer, "R", product) for customer in (100, 101) for product in "XY"]
    df = create_df(
        spark, chain + cycle, "customer_id bigint, review_id string, product_id string"
    )
    assert_rows_equal(
        curation.compute_activity_core(df, ActivityThresholds(2, 2)),
        [(*row, 2, 2) for row in cycle],
    )


def test_query_placeholders_do_not_shadow_session_views(spark, reviews):
    spark.range(3).createTempView("customers")
    try:
        result_df = profile.query_reviews(
            reviews,
            "SELECT (SELECT count(*) FROM customers) AS own, max(c_count) FROM {customers}",
        )
        assert_rows_equal(result_df, [(3, 3)])
        assert [table.name for table in spark.catalog.listTables()] == ["customers"]
    finally:
        spark.catalog.dropTempView("customers")
