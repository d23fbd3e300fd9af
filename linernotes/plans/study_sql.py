"""DuckDB reference queries for the study's deterministic stages."""

from linernotes.plans import inputs_sql as sql

RAW_PROFILE = sql.profile(sql.RAW_REVIEWS)

CURATED_OUTPUT_LINES = f"""
    SELECT concat_ws(chr(9), customer_id, coalesce(review_id, 'None'), product_id,
                     coalesce(star_rating::VARCHAR, 'None'), review_body) AS line_text
    FROM {sql.curated(sql.RAW_REVIEWS)}"""

LONGEST_REVIEW_RANKINGS = " UNION ALL ".join(f"""
    SELECT '{entity}' AS entity,
           row_number() OVER (ORDER BY median_sentences DESC, {entity}_id)::INT AS place,
           {entity}_id::VARCHAR AS entity_id, median_sentences
    FROM (SELECT {entity}_id, median(len({sql.SENTENCE_LIST})) AS median_sentences
          FROM {sql.curated(sql.RAW_REVIEWS)} GROUP BY {entity}_id)
    QUALIFY place <= 10""" for entity in ("customer", "product"))

_TOP_PRODUCT_SENTENCES = sql.encoded(sql.top_product_classes(sql.CURATED_FILE_REVIEWS))

SENTENCE_SIMILARITY_REPORT = f"""
    SELECT * FROM {sql.center_report(_TOP_PRODUCT_SENTENCES, sql.CLASS_KEYS, sql.SENTENCE_IDS)}"""

# The study summary, excluding the Word2Vec average distance because it depends on training.
STUDY_DETERMINISTIC_METRICS = f"""
    WITH raw AS MATERIALIZED (SELECT * FROM {sql.RAW_REVIEWS}),
    handed_over AS MATERIALIZED (
        SELECT * REPLACE (nullif(review_id, 'None') AS review_id,
                          nullif(product_id, 'None') AS product_id)
        FROM {sql.curated_by_medians("raw")}),
    units AS (SELECT * FROM {sql.encoded(sql.top_product_classes("handed_over"))})
    SELECT {sql.CLASS_KEYS},
           {sql.median_count("raw", "customer_id")} AS customer_threshold,
           {sql.median_count("raw", "product_id")} AS product_threshold,
           (SELECT count(*) FROM handed_over) AS n_curated,
           count(*) AS n_sentences,
           max(avg_distance) AS encoder_avg_distance,
           max(sentence) FILTER (place = 1) AS center_sentence,
           count(*) FILTER (len({sql.TOKENS}) > 0) AS n_tokenized
    FROM {sql.centrality("units", sql.CLASS_KEYS, sql.SENTENCE_IDS)}
    GROUP BY {sql.CLASS_KEYS}"""
