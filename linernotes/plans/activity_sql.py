"""DuckDB reference queries for the exact (non-approximate) activity and curation plans."""

from linernotes.plans import inputs_sql as sql

_CUSTOMER_MEDIAN = sql.median_count("reviews", "customer_id")
_PRODUCT_MEDIAN = sql.median_count("reviews", "product_id")
_REVIEWS_WITH_ENTITY_COUNTS = sql.with_counts("reviews")
_HAS_BOTH_IDS = "customer_id IS NOT NULL AND product_id IS NOT NULL"
_DISTINCT_ID_COUNTS = "count(DISTINCT customer_id) AS n_customers, count(DISTINCT product_id) AS n_products"

REVIEWS_PER_CUSTOMER = f"SELECT * FROM {sql.counts('reviews', 'customer_id')}"

REVIEWS_PER_PRODUCT = f"SELECT * FROM {sql.counts('reviews', 'product_id')}"

REVIEWS_WITH_COUNTS = f"""
    SELECT customer_id, review_id, product_id, c_count, p_count,
           c_count >= {_CUSTOMER_MEDIAN} AS active_customer,
           p_count >= {_PRODUCT_MEDIAN} AS popular_product
    FROM {_REVIEWS_WITH_ENTITY_COUNTS} WHERE {_HAS_BOTH_IDS}"""

COUNT_DISTRIBUTION = f"""
    WITH entities AS (
        SELECT 'customer' AS entity, review_count FROM {sql.counts("reviews", "customer_id")}
        UNION ALL SELECT 'product', review_count FROM {sql.counts("reviews", "product_id")})
    SELECT entity, a.review_count,
           count(*) FILTER (b.review_count = a.review_count) AS n_entities,
           avg((b.review_count >= a.review_count)::INT) AS entity_share_at_least,
           sum(b.review_count) FILTER (b.review_count >= a.review_count)
               / nullif(sum(b.review_count), 0) AS review_share_at_least
    FROM (SELECT DISTINCT * FROM entities) a JOIN entities b USING (entity)
    GROUP BY entity, a.review_count"""

PROFILE_BY_YEAR = f"""
    WITH dated AS (SELECT *, year(review_date)::INT AS review_year FROM reviews)
    SELECT review_year, count(*) AS n_reviews, {_DISTINCT_ID_COUNTS},
           max(c_count) AS max_per_customer, max(p_count) AS max_per_product,
           median(c_count) FILTER (c_row = 1) AS median_per_customer,
           median(p_count) FILTER (p_row = 1) AS median_per_product
    FROM (
        SELECT *, count(review_id) OVER c AS c_count, row_number() OVER c AS c_row,
               count(review_id) OVER p AS p_count, row_number() OVER p AS p_row
        FROM dated
        WINDOW c AS (PARTITION BY review_year, customer_id),
               p AS (PARTITION BY review_year, product_id))
    GROUP BY review_year"""

RATING_BREAKDOWN = f"""
    SELECT star_rating, count(*) AS n_reviews, {_DISTINCT_ID_COUNTS},
           count(*) FILTER ({_HAS_BOTH_IDS} AND c_count >= 1 AND p_count >= 2) AS n_active
    FROM {_REVIEWS_WITH_ENTITY_COUNTS} GROUP BY star_rating"""

_MEDIAN_LENGTH_FRAGMENT = f"""
    count(*) AS n_reviews, median(len({sql.SENTENCE_LIST})) AS median_sentences
    FROM {sql.curated("reviews")} GROUP BY ALL"""

MEDIAN_SENTENCES_PER_CUSTOMER = f"SELECT customer_id, {_MEDIAN_LENGTH_FRAGMENT}"

MEDIAN_SENTENCES_PER_PRODUCT = f"SELECT product_id, {_MEDIAN_LENGTH_FRAGMENT}"

CURATION_FUNNEL = f"""
    SELECT step_no, outcome, count(c_count) AS n_reviews, {_DISTINCT_ID_COUNTS}
    FROM (VALUES (1, 'no_customer'), (2, 'inactive_customer'), (3, 'no_product'),
                 (4, 'unpopular_product'), (5, 'no_body'), (6, 'too_short'), (7, 'kept'))
         AS steps(step_no, outcome)
    LEFT JOIN (
        SELECT *, CASE WHEN customer_id IS NULL THEN 1 WHEN c_count < {_CUSTOMER_MEDIAN} THEN 2
                       WHEN product_id IS NULL THEN 3 WHEN p_count < {_PRODUCT_MEDIAN} THEN 4
                       WHEN review_body IS NULL THEN 5 WHEN len({sql.SENTENCE_LIST}) < 2 THEN 6
                       ELSE 7 END AS step_no
        FROM {_REVIEWS_WITH_ENTITY_COUNTS}) USING (step_no)
    GROUP BY step_no, outcome"""

THRESHOLD_SWEEP = f"""
    SELECT customer_threshold, product_threshold, count(c_count) AS n_reviews, {_DISTINCT_ID_COUNTS}
    FROM (SELECT *, unnest([1, 2, 3, 5, 10]) AS product_threshold
          FROM (SELECT unnest([1, 2, 3, 5, 10]) AS customer_threshold))
    LEFT JOIN (SELECT * FROM {_REVIEWS_WITH_ENTITY_COUNTS} WHERE {_HAS_BOTH_IDS} AND len({sql.SENTENCE_LIST}) >= 2)
           ON c_count >= customer_threshold AND p_count >= product_threshold
    GROUP BY customer_threshold, product_threshold"""

# Each iteration recounts the remaining rows and drops those below the thresholds, until all pass.
ACTIVITY_CORE = f"""
    WITH RECURSIVE peeled AS (
        SELECT customer_id, review_id, product_id, 0::BIGINT AS c_count, 0::BIGINT AS p_count,
               {_CUSTOMER_MEDIAN} AS c_min, {_PRODUCT_MEDIAN} AS p_min, false AS settled
        FROM {sql.curated_by_medians("reviews")}
        UNION ALL
        SELECT * FROM (
            SELECT *, bool_and(c_count >= c_min AND p_count >= p_min) OVER () AS settled
            FROM (SELECT customer_id, review_id, product_id,
                         count(review_id) OVER (PARTITION BY customer_id) AS c_count,
                         count(review_id) OVER (PARTITION BY product_id) AS p_count, c_min, p_min
                  FROM peeled WHERE NOT settled))
        WHERE c_count >= c_min AND p_count >= p_min)
    SELECT customer_id, review_id, product_id, c_count, p_count FROM peeled WHERE settled"""
