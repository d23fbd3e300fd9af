"""DuckDB reference queries for the exact plans on stored vectors."""

from linernotes.plans import inputs_sql as sql
from linernotes.plans.text_sql import SENTENCE_TEXT_BY_KEY

_UNIT_VECTORS = sql.with_unit_vector(
    """(SELECT *, count(*) OVER (PARTITION BY sentence_key) AS n_copies FROM sentence_vectors
        QUALIFY row_number() OVER (PARTITION BY sentence_key) = 1)""",
    512,
)
_CLASS_VECTORS = sql.with_sentiment_class(_UNIT_VECTORS)
_RANKED_VECTORS = sql.centrality(_CLASS_VECTORS, sql.CLASS_KEYS, "sentence_key")

VECTOR_STATUSES = f"""
    SELECT sentence_key, n_copies,
           CASE WHEN vector IS NULL THEN 'missing' WHEN len(vector) <> 512 THEN 'wrong_length'
                WHEN NOT finite THEN 'not_finite' WHEN norm = 0 THEN 'zero'
                WHEN abs(norm - 1) > 0.05 THEN 'not_unit' ELSE 'ok' END AS status,
           norm
    FROM {_UNIT_VECTORS}"""

REQUESTED_DISTANCE_MATRICES = f"""
    WITH requested AS MATERIALIZED (
        SELECT *, if(finite, vector::DOUBLE[], NULL) AS stored FROM {_CLASS_VECTORS}
        WHERE product_id IN (SELECT product_id FROM product_requests))
    SELECT {sql.CLASS_KEYS}, a.sentence_key AS key_a, b.sentence_key AS key_b,
           round({sql.DISTANCE}, 9) AS cosine_distance,
           round(1 - list_dot_product(a.stored, b.stored), 9) AS unit_distance
    FROM requested a JOIN requested b USING ({sql.CLASS_KEYS})"""

CLASS_AVERAGE_DISTANCES = f"""
    SELECT DISTINCT {sql.CLASS_KEYS}, n_sentences, n_usable, avg_distance FROM {_RANKED_VECTORS}"""

SENTENCE_CENTRALITY = f"""
    SELECT {sql.CLASS_KEYS}, sentence_key, round(total, 9) AS total_distance, mean_distance, place
    FROM {_RANKED_VECTORS} WHERE place IS NOT NULL"""

CLASS_CENTERS = f"""
    SELECT {sql.CLASS_KEYS}, n_sentences, sentence_key, mean_distance FROM {_RANKED_VECTORS} WHERE place = 1"""

CENTER_NEIGHBOURS = f"""
    SELECT {sql.CLASS_KEYS}, place,
           first(sentence_key) OVER (PARTITION BY {sql.CLASS_KEYS} ORDER BY place) AS center_key,
           sentence_key, distance, sentence
    FROM {sql.center_report(_CLASS_VECTORS, sql.CLASS_KEYS, "sentence_key")}
    JOIN ({SENTENCE_TEXT_BY_KEY}) USING (sentence_key)
    QUALIFY place > 0"""

_LABELLED_VECTORS = sql.with_unit_vector(
    "(SELECT *, embedding AS vector FROM embeddings)", 64
)

EMBEDDING_LABEL_REPORT = f"""
    SELECT label, place, n_sentences AS n_vectors, avg_distance, vec_id, distance
    FROM {sql.center_report(_LABELLED_VECTORS, "label", "vec_id")}"""

REPRESENTATIVE_REVIEWS = f"""
    SELECT {sql.CLASS_KEYS},
           row_number() OVER (PARTITION BY {sql.CLASS_KEYS} ORDER BY score, review_id)::INT AS place,
           review_id, n_sentences, score
    FROM (SELECT {sql.CLASS_KEYS}, split_part(sentence_key, ',', 1) AS review_id,
                 count(*) AS n_sentences, round(avg(mean), 9) AS score
          FROM {_RANKED_VECTORS} WHERE unit IS NOT NULL GROUP BY ALL HAVING count(*) >= 2)
    QUALIFY place <= 3"""

SENTENCE_SILHOUETTES = f"""
    WITH usable AS MATERIALIZED (SELECT * FROM {_CLASS_VECTORS} WHERE unit IS NOT NULL)
    SELECT *, CASE WHEN own_distance = 0 AND other_distance = 0 THEN 0
                   ELSE (other_distance - own_distance) / greatest(own_distance, other_distance)
              END AS silhouette
    FROM (
        SELECT product_id, a.sentiment, a.sentence_key,
               round(avg({sql.DISTANCE}) FILTER (
                   a.sentiment = b.sentiment AND a.sentence_key <> b.sentence_key
               ), 9) AS own_distance,
               round(avg({sql.DISTANCE}) FILTER (a.sentiment <> b.sentiment), 9) AS other_distance
        FROM usable a JOIN usable b USING (product_id) GROUP BY ALL)"""

RATING_DISTANCES = f"""
    WITH usable AS MATERIALIZED (SELECT * FROM {_UNIT_VECTORS} WHERE unit IS NOT NULL),
    sizes AS (
        SELECT rating::INT AS rating, count(unit) AS n
        FROM range(1, 6) AS t(rating) LEFT JOIN usable ON star_rating = rating GROUP BY ALL),
    means AS (
        SELECT a.star_rating AS low, b.star_rating AS high,
               round(favg({sql.DISTANCE}), 9) AS avg_distance
        FROM usable a JOIN usable b
          ON a.star_rating <= b.star_rating AND a.sentence_key <> b.sentence_key
        GROUP BY ALL)
    SELECT a.rating AS rating_a, b.rating AS rating_b, a.n AS n_a, b.n AS n_b, avg_distance
    FROM sizes a JOIN sizes b ON a.rating <= b.rating
    LEFT JOIN means ON low = a.rating AND high = b.rating"""

CENTER_MATCHES = f"""
    SELECT a.product_id, a.sentiment, row_number() OVER (
               PARTITION BY a.product_id, a.sentiment
               ORDER BY round({sql.DISTANCE}, 9), b.sentence_key)::INT AS place,
           a.sentence_key AS center_key, b.sentence_key AS match_key,
           b.product_id AS match_product_id, round({sql.DISTANCE}, 9) AS distance
    FROM (SELECT * EXCLUDE (place) FROM {_RANKED_VECTORS} WHERE place = 1) a
    JOIN {_UNIT_VECTORS} b ON a.product_id <> b.product_id AND b.unit IS NOT NULL
    WHERE a.product_id IN (
        SELECT product_id FROM sentence_vectors WHERE product_id IS NOT NULL
        GROUP BY product_id ORDER BY count(DISTINCT sentence_key) DESC, product_id LIMIT 10)
    QUALIFY place <= 10"""

# Greedy selection: each iteration keeps the sentences far enough from all previous picks,
# and the most central of them becomes the next pick.
DIVERSE_PICKS = f"""
    WITH RECURSIVE eligible AS (
        SELECT {sql.CLASS_KEYS}, 1 AS pick_no, sentence_key, place, unit, NULL::DOUBLE AS nearest
        FROM {_RANKED_VECTORS} WHERE place IS NOT NULL
        UNION ALL
        SELECT {sql.CLASS_KEYS}, a.pick_no + 1, a.sentence_key, a.place, a.unit,
               least(a.nearest, round({sql.DISTANCE}, 9))
        FROM eligible a
        JOIN (SELECT {sql.CLASS_KEYS}, arg_min(unit, place) AS unit FROM eligible GROUP BY ALL) b
        USING ({sql.CLASS_KEYS})
        WHERE a.pick_no < 5 AND round({sql.DISTANCE}, 9) >= 0.5)
    SELECT {sql.CLASS_KEYS}, pick_no, sentence_key, place AS centrality_place,
           nearest AS nearest_pick_distance
    FROM eligible
    QUALIFY row_number() OVER (PARTITION BY {sql.CLASS_KEYS}, pick_no ORDER BY place) = 1"""
