"""DuckDB reference queries for the streaming jobs' results once all input is processed."""

from linernotes.plans import inputs_sql as sql
from linernotes.plans.encoded_sql import CURATED_CLASS_UNITS

REVIEW_PROFILE = sql.profile("reviews")

CURATED_REVIEWS = f"SELECT * FROM {sql.curated('reviews')}"

CURRENT_REVIEWS = f"""
    SELECT review_id, change_id, customer_id, product_id, star_rating, review_body
    FROM {sql.LATEST_CHANGES} WHERE change_type <> 'remove'"""

DAILY_SENTIMENT = """
    SELECT product_id, changed_at::DATE AS review_day,
           count(*) FILTER (star_rating >= 4) AS n_positive,
           count(*) FILTER (star_rating <= 2) AS n_negative,
           count(*) FILTER (coalesce(star_rating, 3) = 3) AS n_other,
           count(*) FILTER (received_at > changed_at + INTERVAL 24 HOURS) AS n_late
    FROM (SELECT DISTINCT * FROM review_feed)
    WHERE change_type = 'add' AND product_id IS NOT NULL AND changed_at IS NOT NULL
    GROUP BY ALL"""

_UPSERT_CHANGES = (
    "(SELECT DISTINCT * FROM review_feed WHERE change_type IN ('add', 'edit'))"
)

DISTANCES_TO_CENTER = f"""
    SELECT change_id, a.sentence_pos, {sql.CLASS_KEYS}, a.sentence,
           round(1 - list_sum(list_transform(a.unit, lambda x, i: x * b.unit[i])), 9) AS distance
    FROM {sql.encoded(sql.with_sentiment_class(_UPSERT_CHANGES))} a
    LEFT JOIN (SELECT * FROM {sql.centrality(CURATED_CLASS_UNITS, sql.CLASS_KEYS, sql.SENTENCE_IDS)}
               WHERE place = 1) b USING ({sql.CLASS_KEYS})"""
