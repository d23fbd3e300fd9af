"""DuckDB reference queries for the plans that encode review text."""

from linernotes.plans import inputs_sql as sql

CURATED_CLASS_UNITS = sql.encoded(
    sql.with_sentiment_class(sql.curated_by_medians("reviews"))
)

ALL_PRODUCTS_REPORT = f"""
    SELECT * FROM {sql.center_report(CURATED_CLASS_UNITS, sql.CLASS_KEYS, sql.SENTENCE_IDS)}"""

_NUMBERED_REVIEWS = f"""(
    SELECT *, row_number() OVER () AS review_no
    FROM {sql.with_sentiment_class(sql.curated_by_medians("reviews"))})"""

GAP_STANDARD_ERRORS = f"""
    WITH units AS MATERIALIZED (SELECT * FROM {sql.encoded(_NUMBERED_REVIEWS)}),
    per_review AS (
        SELECT {sql.CLASS_KEYS}, a.review_no, max(a.review_length) AS n, fsum({sql.DISTANCE}) AS to_all,
               fsum({sql.DISTANCE}) FILTER (a.review_no = b.review_no) AS to_own
        FROM units a JOIN units b USING ({sql.CLASS_KEYS}) GROUP BY ALL),
    left_out AS (
        SELECT {sql.CLASS_KEYS}, sum(n) OVER class AS size, sum(to_all) OVER class AS total,
               (total - 2 * to_all + to_own) / nullif((size - n) * (size - n - 1), 0) AS without_it
        FROM per_review WINDOW class AS (PARTITION BY {sql.CLASS_KEYS})),
    classes AS (
        SELECT {sql.CLASS_KEYS}, count(*) AS n, max(total / (size * (size - 1))) AS distance,
               (count(*) - 1) * var_pop(without_it) AS variance
        FROM left_out GROUP BY ALL HAVING count(*) >= 2)
    SELECT product_id, p.n AS positive_reviews, q.n AS negative_reviews,
           round(p.distance, 9) AS positive_distance, round(q.distance, 9) AS negative_distance,
           round(q.distance - p.distance, 9) AS gap, round(sqrt(p.variance), 9) AS positive_error,
           round(sqrt(q.variance), 9) AS negative_error,
           round(sqrt(p.variance + q.variance), 9) AS gap_error
    FROM classes p JOIN classes q USING (product_id)
    WHERE p.sentiment = 'positive' AND q.sentiment = 'negative'"""

TOP_PRODUCT_CONTRASTS = f"""
    WITH leaders AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY review_count DESC, product_id)::INT AS place, product_id
        FROM {sql.counts("reviews", "product_id")}
        WHERE product_id IS NOT NULL QUALIFY place <= 10),
    chosen AS (SELECT * FROM reviews SEMI JOIN leaders USING (product_id)),
    units AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id, (sentiment = 'positive')::INT AS pro
        FROM {sql.encoded(sql.with_sentiment_class("chosen"))}),
    pairs AS (
        SELECT product_id, a.id = b.id AS itself, a.pro + b.pro AS n_pro, {sql.DISTANCE} AS distance
        FROM units a JOIN units b USING (product_id))
    SELECT place, product_id,
           count(*) FILTER (itself AND n_pro = 2) AS n_positive,
           count(*) FILTER (itself AND n_pro = 0) AS n_negative,
           round(favg(distance) FILTER (NOT itself AND n_pro = 2), 9) AS positive_distance,
           round(favg(distance) FILTER (NOT itself AND n_pro = 0), 9) AS negative_distance,
           round(favg(distance) FILTER (n_pro = 1), 9) AS between_distance
    FROM leaders LEFT JOIN pairs USING (product_id) GROUP BY place, product_id"""


def _class_summaries(units_sql: str) -> str:
    return f"""(
        SELECT {sql.CLASS_KEYS}, n_sentences, avg_distance, max(sentence) FILTER (place = 1) AS center
        FROM {sql.centrality(units_sql, sql.CLASS_KEYS, sql.SENTENCE_IDS)} GROUP BY ALL)"""


ENCODER_COMPARISON = f"""
    SELECT {sql.CLASS_KEYS}, n_sentences, a.avg_distance AS pretrained_distance,
           b.avg_distance AS hashed_distance, a.center = b.center AS same_center
    FROM {_class_summaries(sql.encoded(sql.with_sentiment_class("reviews")))} a
    JOIN {_class_summaries(sql.with_unit_vector(sql.hashed_vectors(sql.with_sentiment_class("reviews")), 64))} b
    USING ({sql.CLASS_KEYS}, n_sentences)
    WHERE n_sentences >= 2"""

_DISTINCT_REVIEWS = "(SELECT DISTINCT customer_id, review_id, review_body FROM reviews)"

CUSTOMER_SELF_SIMILARITY = f"""
    WITH usable AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id FROM {sql.encoded(_DISTINCT_REVIEWS)}
        WHERE unit IS NOT NULL)
    SELECT a.customer_id, count(DISTINCT a.review_id) AS n_reviews,
           count(DISTINCT a.id) AS n_sentences, round(favg({sql.DISTANCE}), 9) AS avg_distance
    FROM usable a JOIN usable b ON a.customer_id = b.customer_id AND a.review_id <> b.review_id
    GROUP BY a.customer_id"""
