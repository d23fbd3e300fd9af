"""DuckDB reference queries for the plans that load, export and update tables."""

from linernotes.plans import inputs_sql as sql

LINE_STATUSES = f"""
    SELECT file_name, line_no, review_id, coalesce(fault, CASE
               WHEN row_number() OVER (
                   PARTITION BY review_id, fault ORDER BY file_name, line_no) > 1
               THEN 'repeat' ELSE 'loaded' END) AS status
    FROM (
        SELECT *, CASE WHEN NOT fits_header THEN 'field_count'
                       WHEN review_id IS NULL THEN 'review_id'
                       WHEN customer_id IS NULL THEN 'customer_id'
                       WHEN product_id IS NULL THEN 'product_id'
                       WHEN coalesce(star_rating, 0) NOT BETWEEN 1 AND 5 THEN 'star_rating'
                  END AS fault
        FROM {sql.RAW_LINES})"""

CURATED_FILE_FAULTS = f"""
    SELECT file_name, count(*) AS n_lines, count(*) FILTER (blank) AS n_blank,
           count(*) FILTER (NOT blank AND n_fields <> 5) AS n_wrong_width,
           count(*) FILTER (NOT blank AND (
               customer_id IS NULL OR review_id IS NULL OR product_id IS NULL)) AS n_missing_key,
           count(*) FILTER (
               NOT blank AND coalesce(star_rating, 0) NOT BETWEEN 1 AND 5) AS n_bad_rating,
           count(*) FILTER (NOT blank AND coalesce(len({sql.SENTENCE_LIST}), 0) < 2) AS n_short,
           count(*) FILTER (NOT blank AND uses > 1) AS n_repeated_id
    FROM (SELECT *, count(review_id) OVER (PARTITION BY review_id, blank) AS uses
          FROM {sql.CURATED_LINES})
    GROUP BY file_name"""

ALL_REVIEWS = f"SELECT {sql.REVIEW_COLUMNS} FROM reviews"

CURATED_BY_MEDIANS = f"SELECT * FROM {sql.curated_by_medians('reviews')}"

MERGED_REVIEWS = f"SELECT * FROM {sql.MERGED_REVIEWS}"

CURATION_DELTAS = f"""
    SELECT {sql.REVIEW_COLUMNS}, sum(step)::BIGINT AS delta
    FROM (SELECT *, -1 AS step FROM {sql.curated("reviews")}
          UNION ALL SELECT *, 1 FROM {sql.curated(sql.MERGED_REVIEWS)})
    GROUP BY ALL HAVING sum(step) <> 0"""


def _class_distances(reviews: str) -> str:
    ranked = sql.centrality(
        sql.encoded(sql.with_sentiment_class(reviews)), sql.CLASS_KEYS, sql.SENTENCE_IDS
    )
    return (
        f"(SELECT DISTINCT {sql.CLASS_KEYS}, n_sentences, avg_distance FROM {ranked})"
    )


CLASS_DISTANCES_BEFORE_AND_AFTER = f"""
    SELECT {sql.CLASS_KEYS},
           coalesce(earlier.n_sentences, 0) AS n_before, coalesce(later.n_sentences, 0) AS n_after,
           earlier.avg_distance AS avg_before, later.avg_distance AS avg_after
    FROM {_class_distances("reviews")} AS earlier
    FULL JOIN {_class_distances(sql.MERGED_REVIEWS)} AS later USING ({sql.CLASS_KEYS})"""


def _first_per_review_id(split_expr: str) -> str:
    return f"""(
        SELECT *, review_body AS body FROM {sql.curated_by_medians("reviews", split_expr)}
        WHERE review_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY review_id ORDER BY review_body, product_id, star_rating) = 1)"""


def _stored_sentences(split_expr: str) -> str:
    """Select each stored sentence with its character span ``[low, high)`` in the cleaned body."""
    return f"""(
        SELECT review_id || ',' || sentence_pos AS sentence_key, product_id, star_rating,
               coalesce(unit, repeat([0.0::DOUBLE], 32)) AS vector, {sql.SENTENCE_IDS}, body,
               sum(length(sentence) + 1) OVER (
                   PARTITION BY review_id ORDER BY sentence_pos) AS high,
               high - length(sentence) - 1 AS low
        FROM {sql.encoded(_first_per_review_id(split_expr), split_expr)})"""


KEYED_SENTENCE_VECTORS = f"""
    SELECT sentence_key, product_id, star_rating, vector
    FROM {_stored_sentences(sql.SENTENCE_LIST)}"""

MIGRATED_SENTENCE_VECTORS = f"""
    SELECT n.sentence_key, n.product_id, n.star_rating, n.vector, n.sentence,
           min(o.sentence_pos) AS old_first_pos, max(o.sentence_pos) AS old_last_pos
    FROM {_stored_sentences(sql.SENTENCE_LIST_KEEPING_ABBREVIATIONS)} n
    LEFT JOIN {_stored_sentences(sql.SENTENCE_LIST)} o
        ON o.review_id = n.review_id AND o.body = n.body AND o.low < n.high AND n.low < o.high
    GROUP BY ALL"""
