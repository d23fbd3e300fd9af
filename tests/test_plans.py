"""Compare every plan that has an exact result with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from linernotes.plans import (
    activity,
    activity_sql,
    encoded,
    encoded_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
    study,
    study_sql,
    text,
    text_sql,
    vectors,
    vectors_sql,
)
from tests.support import LARGE_SCALE_CONFIG, assert_matches_sql, configured


def study_fixed_figures(spark, data_dir):
    return study.review_study_end_to_end(spark, data_dir).drop("word2vec_avg_distance")


SQL_BY_PLAN = {
    study_fixed_figures: study_sql.STUDY_DETERMINISTIC_METRICS,
    study.profile_reviews: study_sql.RAW_PROFILE,
    study.curate_reviews: study_sql.CURATED_OUTPUT_LINES,
    study.longest_review_rankings: study_sql.LONGEST_REVIEW_RANKINGS,
    study.sentence_similarity_report: study_sql.SENTENCE_SIMILARITY_REPORT,
    storage.load_reviews_with_quarantine: storage_sql.LINE_STATUSES,
    storage.audit_curated_files: storage_sql.CURATED_FILE_FAULTS,
    storage.export_reviews_tsv: storage_sql.ALL_REVIEWS,
    storage.curate_by_medians: storage_sql.CURATED_BY_MEDIANS,
    storage.merge_review_feed: storage_sql.MERGED_REVIEWS,
    storage.refresh_curated_reviews: storage_sql.CURATION_DELTAS,
    storage.refresh_class_distances: storage_sql.CLASS_DISTANCES_BEFORE_AND_AFTER,
    storage.store_sentence_vectors: storage_sql.KEYED_SENTENCE_VECTORS,
    storage.migrate_sentence_store: storage_sql.MIGRATED_SENTENCE_VECTORS,
    activity.reviews_per_customer: activity_sql.REVIEWS_PER_CUSTOMER,
    activity.reviews_per_product: activity_sql.REVIEWS_PER_PRODUCT,
    activity.reviews_with_activity_counts: activity_sql.REVIEWS_WITH_COUNTS,
    activity.review_count_distribution: activity_sql.COUNT_DISTRIBUTION,
    activity.profile_by_year: activity_sql.PROFILE_BY_YEAR,
    activity.sql_over_review_views: activity_sql.RATING_BREAKDOWN,
    activity.median_sentences_per_customer: activity_sql.MEDIAN_SENTENCES_PER_CUSTOMER,
    activity.median_sentences_per_product: activity_sql.MEDIAN_SENTENCES_PER_PRODUCT,
    activity.curation_funnel: activity_sql.CURATION_FUNNEL,
    activity.curation_threshold_sweep: activity_sql.THRESHOLD_SWEEP,
    activity.activity_core: activity_sql.ACTIVITY_CORE,
    text.select_product_classes: text_sql.REQUESTED_CLASS_REVIEWS,
    text.split_sentences: text_sql.KEYED_SENTENCES,
    text.split_sentences_keeping_abbreviations: text_sql.SENTENCES_KEEPING_ABBREVIATIONS,
    text.sentences_per_review: text_sql.SENTENCES_PER_REVIEW,
    text.tokenize_sentences: text_sql.SENTENCE_TOKENS,
    text.tokenized_class_sentences: text_sql.TRAINING_SENTENCES,
    text.lookup_sentence_text: text_sql.SENTENCE_TEXT_BY_KEY,
    text.class_sentence_counts: text_sql.CLASS_SENTENCE_COUNTS,
    text.sentiment_vocabulary: text_sql.SENTIMENT_VOCABULARY,
    text.class_distinctive_words: text_sql.DISTINCTIVE_WORDS,
    text.embed_sentences: text_sql.PRETRAINED_SENTENCE_VECTORS,
    text.embed_sentences_hashed: text_sql.HASHED_SENTENCE_VECTORS,
    vectors.audit_sentence_vectors: vectors_sql.VECTOR_STATUSES,
    vectors.pairwise_distances: vectors_sql.REQUESTED_DISTANCE_MATRICES,
    vectors.class_avg_distance: vectors_sql.CLASS_AVERAGE_DISTANCES,
    vectors.sentence_centrality: vectors_sql.SENTENCE_CENTRALITY,
    vectors.class_centers: vectors_sql.CLASS_CENTERS,
    vectors.center_neighbours: vectors_sql.CENTER_NEIGHBOURS,
    vectors.embedding_label_report: vectors_sql.EMBEDDING_LABEL_REPORT,
    vectors.representative_reviews: vectors_sql.REPRESENTATIVE_REVIEWS,
    vectors.sentence_silhouettes: vectors_sql.SENTENCE_SILHOUETTES,
    vectors.rating_distance_matrix: vectors_sql.RATING_DISTANCES,
    vectors.center_matches_in_other_products: vectors_sql.CENTER_MATCHES,
    vectors.diverse_class_summary: vectors_sql.DIVERSE_PICKS,
    encoded.similarity_report_all_products: encoded_sql.ALL_PRODUCTS_REPORT,
    encoded.top_products_class_contrast: encoded_sql.TOP_PRODUCT_CONTRASTS,
    encoded.class_gap_standard_errors: encoded_sql.GAP_STANDARD_ERRORS,
    encoded.encoder_comparison: encoded_sql.ENCODER_COMPARISON,
    encoded.customer_self_similarity: encoded_sql.CUSTOMER_SELF_SIMILARITY,
    streams.stream_profile: streams_sql.REVIEW_PROFILE,
    streams.stream_curation: streams_sql.CURATED_REVIEWS,
    streams.stream_current_reviews: streams_sql.CURRENT_REVIEWS,
    streams.stream_daily_sentiment: streams_sql.DAILY_SENTIMENT,
    streams.stream_class_distance: vectors_sql.CLASS_AVERAGE_DISTANCES,
    streams.stream_distance_to_center: streams_sql.DISTANCES_TO_CENTER,
}

SCENARIOS = {
    "sample": ("sample_dir", {}),
    "awkward": ("awkward_dir", {}),
    "large_scale": ("awkward_dir", LARGE_SCALE_CONFIG),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark):
    """Return a future per selected plan. Plans run concurrently, as one leaves most cores idle."""
    fixture_name, config = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(fixture_name)
    tests = (test for test in request.session.items if test.module is request.module)
    plans = dict.fromkeys(test.callspec.params["plan"] for test in tests)

    def compare(plan):
        assert_matches_sql(plan(spark, data_dir), data_dir, SQL_BY_PLAN[plan])

    with configured(spark, config), ThreadPoolExecutor(max_workers=5) as pool:
        return {plan: pool.submit(compare, plan) for plan in plans}


@pytest.mark.parametrize("plan", SQL_BY_PLAN, ids=lambda plan: plan.__name__)
def test_plan_matches_reference_sql(comparisons, plan):
    comparisons[plan].result()
