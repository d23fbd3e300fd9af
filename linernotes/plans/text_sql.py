"""DuckDB reference queries for the deterministic text processing plans."""

from linernotes.plans import inputs_sql as sql

REQUESTED_CLASS_REVIEWS = f"""
    SELECT {sql.REVIEW_COLUMNS}, sentiment FROM {sql.with_sentiment_class("reviews")}
    WHERE review_body IS NOT NULL AND product_id IN (SELECT product_id FROM product_requests)"""

KEYED_SENTENCES = f"""
    SELECT review_id, sentence_pos, review_id || ',' || sentence_pos AS sentence_key, sentence
    FROM {sql.sentences("reviews")}"""

SENTENCES_KEEPING_ABBREVIATIONS = f"""
    SELECT {sql.SENTENCE_IDS} FROM {sql.sentences("reviews", sql.SENTENCE_LIST_KEEPING_ABBREVIATIONS)}"""

SENTENCES_PER_REVIEW = f"""
    SELECT review_id, product_id, len({sql.SENTENCE_LIST})::INT AS n_sentences,
           coalesce(n_sentences >= 2, false) AS long_enough
    FROM reviews"""

SENTENCE_TOKENS = f"""
    SELECT review_id, sentence_pos, {sql.NORMALIZED} AS normalized, {sql.TOKENS} AS tokens
    FROM {sql.sentences("reviews")}"""

TRAINING_SENTENCES = f"""
    SELECT {sql.CLASS_KEYS}, review_id, sentence_pos, tokens
    FROM {sql.training_sentences(sql.with_sentiment_class("reviews"))}"""

SENTENCE_TEXT_BY_KEY = f"""
    SELECT sentence_key, review_id, sentence_pos, pieces[sentence_pos] AS sentence,
           CASE WHEN review_id IS NULL THEN 'bad_key' WHEN pieces IS NULL THEN 'no_review'
                WHEN sentence IS NULL THEN 'no_position' ELSE 'found' END AS status
    FROM (
        SELECT sentence_key, if(valid, split_part(sentence_key, ',', 1), NULL) AS review_id,
               if(valid, split_part(sentence_key, ',', 2), NULL)::INT AS sentence_pos
        FROM (SELECT DISTINCT sentence_key,
                     regexp_full_match(sentence_key, '[^,]+,[0-9]{{1,9}}') AS valid
              FROM sentence_vectors))
    LEFT JOIN (
        SELECT review_id, {sql.SENTENCE_LIST} AS pieces
        FROM (SELECT review_id, min(review_body) AS review_body FROM reviews GROUP BY review_id)
    ) USING (review_id)"""

CLASS_SENTENCE_COUNTS = f"""
    SELECT {sql.CLASS_KEYS}, n_reviews, n_sentences, coalesce(n_tokenized, 0) AS n_tokenized
    FROM (SELECT {sql.CLASS_KEYS}, count(*) AS n_reviews,
                 sum(len({sql.SENTENCE_LIST}))::BIGINT AS n_sentences
          FROM {sql.with_sentiment_class("reviews")} WHERE review_body IS NOT NULL GROUP BY ALL)
    LEFT JOIN (SELECT {sql.CLASS_KEYS}, count(*) AS n_tokenized FROM ({TRAINING_SENTENCES}) GROUP BY ALL)
    USING ({sql.CLASS_KEYS})"""

SENTIMENT_VOCABULARY = f"""
    WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ({TRAINING_SENTENCES}))
    SELECT sentiment, word, count(*) AS n_uses, count(DISTINCT id) AS n_sentences,
           count(DISTINCT product_id) AS n_products,
           word IN (SELECT word FROM encoder_words) AS in_encoder
    FROM (SELECT id, {sql.CLASS_KEYS}, unnest(tokens) AS word FROM numbered)
    GROUP BY sentiment, word"""

DISTINCTIVE_WORDS = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER () AS id FROM ({TRAINING_SENTENCES})),
    sizes AS (SELECT {sql.CLASS_KEYS}, count(*) AS size FROM numbered GROUP BY ALL),
    holding AS MATERIALIZED (
        SELECT {sql.CLASS_KEYS}, word, count(DISTINCT id) AS n
        FROM (SELECT id, {sql.CLASS_KEYS}, unnest(tokens) AS word FROM numbered) GROUP BY ALL),
    cells AS (
        SELECT {sql.CLASS_KEYS}, word, n AS a, size - n AS c,
               (sum(n) OVER (PARTITION BY product_id, word) - n)::BIGINT AS b,
               total - size - b AS d, total
        FROM holding JOIN (SELECT *, sum(size) OVER (PARTITION BY product_id) AS total FROM sizes)
        USING ({sql.CLASS_KEYS})),
    scored AS (
        SELECT *, round(2 * list_sum(list_transform(
            [[a, a + b, a + c], [b, a + b, b + d], [c, c + d, a + c], [d, c + d, b + d]],
            lambda x: if(x[1] > 0, x[1] * ln(x[1] * total / (x[2] * x[3])), 0))), 6) AS score
        FROM cells WHERE a * (b + d) > b * (a + c))
    SELECT {sql.CLASS_KEYS},
           row_number() OVER (PARTITION BY {sql.CLASS_KEYS} ORDER BY score DESC, word)::INT AS place,
           word, a AS n_own, b AS n_other, score
    FROM scored QUALIFY place <= 10"""

PRETRAINED_SENTENCE_VECTORS = f"""
    SELECT {sql.SENTENCE_IDS}, n_known, coalesce(unit, repeat([0.0::DOUBLE], 32)) AS vector
    FROM {sql.encoded("reviews")}"""

HASHED_SENTENCE_VECTORS = (
    f"SELECT {sql.SENTENCE_IDS}, vector FROM {sql.hashed_vectors('reviews')}"
)
