"""Shared DuckDB SQL fragments for the reference queries that define each plan's expected output.

They favour clarity over performance. In particular, distances are summed over all pairs to verify
the library's closed-form formulas independently. Relations are parenthesized subqueries.
"""

REVIEW_COLUMNS = "customer_id, review_id, product_id, star_rating, review_body"
SENTIMENT = "CASE WHEN star_rating >= 4 THEN 'positive' WHEN star_rating <= 2 THEN 'negative' END"
IS_BLANK = r"regexp_full_match(line_text, '[ \t]*')"
CLEAN_BODY = r"trim(regexp_replace(review_body, '[\x09-\x0d\x1c-\x1f\x85\p{Z}]+', ' ', 'g'), ' ')"
SENTENCE_LIST = rf"""list_filter(
    string_split(regexp_replace({CLEAN_BODY}, '([.!?]["'')\]]*) ', '\1' || chr(31), 'g'), chr(31)),
    lambda s: s <> '')"""
SENTENCE_LIST_KEEPING_ABBREVIATIONS = rf"""list_filter(string_split(rtrim(array_to_string(
    list_transform(string_split({CLEAN_BODY}, ' '), lambda w: w || CASE
        WHEN regexp_matches(w, '[.!?]["'')\]]*$') AND NOT (strlen(w) = length(w) AND list_contains(
            ['mr.', 'mrs.', 'ms.', 'dr.', 'st.', 'vol.', 'feat.', 'vs.', 'etc.', 'e.g.', 'i.e.'],
            lower(w)))
        THEN chr(31) ELSE ' ' END), ''), ' '), chr(31)), lambda s: s <> '')"""

# DuckDB's lower() maps each character independently, so handle the dotted capital I and final
# sigma first.
NORMALIZED = r"""lower(regexp_replace(
    replace(regexp_replace(sentence, '[^\p{L}\p{N}_ ]', '', 'g'), chr(304), 'i' || chr(775)),
    '([\p{Lu}\p{Ll}\p{Lt}])Σ($|[^\p{Lu}\p{Ll}\p{Lt}])', '\1ς\2', 'g'))"""
TOKENS = f"list_filter(string_split({NORMALIZED}, ' '), lambda t: t <> '')"

# Cosine distance between rows a and b. "unit" is null for a zero or invalid vector, which gives 0.
DISTANCE = "coalesce(1 - list_dot_product(a.unit, b.unit), 0)"


def _parse_integer(field: str, sql_type: str) -> str:
    is_valid = f"regexp_full_match({field}, ' *[+-]?[0-9]+ *')"
    return f"CASE WHEN {is_valid} THEN try_cast(trim({field}) AS {sql_type}) END"


def _typed_review_columns(field_template: str) -> str:
    """Build the five typed review columns from a template using ``{name}`` or ``{position}``."""
    fields = [
        field_template.format(name=n, position=p)
        for p, n in enumerate(REVIEW_COLUMNS.split(", "), start=1)
    ]
    return f"""{_parse_integer(fields[0], "BIGINT")} AS customer_id, {fields[1]} AS review_id,
        {fields[2]} AS product_id, {_parse_integer(fields[3], "INT")} AS star_rating,
        {fields[4]} AS review_body"""


RAW_LINES = f"""(
    SELECT file_name, line_no, coalesce(len(fields) = len(names), false) AS fits_header,
           {_typed_review_columns("nullif(fields[list_position(names, '{name}')], '')")}
    FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM review_lines)
    LEFT JOIN (SELECT file_name, line_text AS header, string_split(line_text, chr(9)) AS names
               FROM review_lines WHERE line_no = 1) USING (file_name)
    WHERE NOT {IS_BLANK} AND line_text IS DISTINCT FROM header)"""

CURATED_LINES = f"""(
    SELECT file_name, {IS_BLANK} AS blank, len(fields) AS n_fields,
           {_typed_review_columns("nullif(nullif(fields[{position}], ''), 'None')")}
    FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM curated_lines))"""

RAW_REVIEWS = f"(SELECT {REVIEW_COLUMNS} FROM {RAW_LINES})"
CURATED_FILE_REVIEWS = f"(SELECT {REVIEW_COLUMNS} FROM {CURATED_LINES} WHERE NOT blank)"

LATEST_CHANGES = """(
    SELECT * FROM review_feed
    WHERE review_id IS NOT NULL AND changed_at IS NOT NULL
      AND change_type IN ('add', 'edit', 'remove')
    QUALIFY row_number() OVER (
        PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1)"""

MERGED_REVIEWS = f"""(
    SELECT {REVIEW_COLUMNS} FROM reviews ANTI JOIN {LATEST_CHANGES} USING (review_id)
    UNION ALL
    SELECT {REVIEW_COLUMNS} FROM {LATEST_CHANGES} WHERE change_type <> 'remove')"""


def counts(reviews: str, key: str) -> str:
    """Count reviews per ``key`` (customer or product)."""
    return f"(SELECT {key}, count(review_id) AS review_count FROM {reviews} GROUP BY {key})"


def median_count(reviews: str, key: str) -> str:
    """Return a scalar subquery for the median review count per ``key``."""
    return f"(SELECT median(review_count) FROM {counts(reviews, key)})"


def with_counts(reviews: str) -> str:
    """Add per-customer and per-product review counts to each review."""
    return f"""(
        SELECT *, count(review_id) OVER (PARTITION BY customer_id) AS c_count,
               count(review_id) OVER (PARTITION BY product_id) AS p_count
        FROM {reviews})"""


def curated(
    reviews: str,
    customer_threshold: str = "1",
    product_threshold: str = "2",
    split_expr: str = SENTENCE_LIST,
) -> str:
    """Select reviews that meet both review count thresholds and have at least two sentences."""
    return f"""(
        SELECT {REVIEW_COLUMNS} FROM {with_counts(reviews)}
        WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
          AND c_count >= {customer_threshold} AND p_count >= {product_threshold} AND len({split_expr}) >= 2)"""


def curated_by_medians(reviews: str, split_expr: str = SENTENCE_LIST) -> str:
    """Curate reviews using the median customer and product review counts as thresholds."""
    return curated(
        reviews,
        median_count(reviews, "customer_id"),
        median_count(reviews, "product_id"),
        split_expr,
    )


def with_sentiment_class(reviews: str) -> str:
    """Add ``sentiment``, dropping rows that are neutral, unrated or missing a product ID."""
    return f"""(
        SELECT *, {SENTIMENT} AS sentiment FROM {reviews}
        WHERE product_id IS NOT NULL AND star_rating <> 3)"""


def top_product_classes(reviews: str) -> str:
    """Select the positive and negative reviews of the product with the most rows."""
    return f"""(
        SELECT * FROM {with_sentiment_class(reviews)} WHERE product_id = (
            SELECT product_id FROM {reviews} WHERE product_id IS NOT NULL
            GROUP BY product_id ORDER BY count(*) DESC, product_id LIMIT 1))"""


def sentences(reviews: str, split_expr: str = SENTENCE_LIST) -> str:
    """Explode reviews into one row per sentence, with its position and review's sentence count."""
    return f"""(
        SELECT * EXCLUDE (pieces, review_body), len(pieces) AS review_length,
               generate_subscripts(pieces, 1)::INT AS sentence_pos, unnest(pieces) AS sentence
        FROM (SELECT *, {split_expr} AS pieces FROM {reviews}))"""


def training_sentences(reviews: str) -> str:
    """Select sentences with at least one token from reviews with at least two sentences."""
    return f"""(
        SELECT * FROM (SELECT *, {TOKENS} AS tokens FROM {sentences(reviews)})
        WHERE review_length >= 2 AND len(tokens) > 0)"""


def with_unit_vector(relation: str, dimensions: int) -> str:
    """Add ``finite``, ``norm`` and ``unit`` columns. ``unit`` is null for zero or invalid vectors."""
    return f"""(
        SELECT *, if(norm > 0, list_transform(vector, lambda x: x::DOUBLE / norm), NULL) AS unit
        FROM (
            SELECT *, CASE WHEN finite
                      THEN sqrt(list_sum(list_transform(vector, lambda x: x::DOUBLE * x)))
                      END AS norm
            FROM (
                SELECT *, coalesce(len(vector) = {dimensions} AND {dimensions} =
                                   len(list_filter(vector, lambda x: isfinite(x))), false) AS finite
                FROM {relation})))"""


def encoded(reviews: str, split_expr: str = SENTENCE_LIST) -> str:
    """Embed each sentence as the normalized sum (``unit``) of its pretrained word vectors.

    ``n_known`` is the number of in-vocabulary tokens in the sentence.
    """
    summed_vectors = f"""(
        WITH cut AS MATERIALIZED (SELECT * FROM {sentences(reviews, split_expr)}),
        used AS (SELECT *, unnest({TOKENS}) AS word FROM (SELECT DISTINCT sentence FROM cut)),
        parts AS (
            SELECT sentence, generate_subscripts(vector, 1) AS axis, unnest(vector)::DOUBLE AS part
            FROM used JOIN encoder_words USING (word)),
        totals AS (SELECT sentence, axis, sum(part) AS total, count(*) AS n FROM parts GROUP BY ALL)
        SELECT cut.*, coalesce(n, 0)::INT AS n_known, vector
        FROM cut LEFT JOIN (
            SELECT sentence, max(n) AS n, list(total ORDER BY axis) AS vector
            FROM totals GROUP BY sentence) USING (sentence))"""
    return with_unit_vector(summed_vectors, 32)


def hashed_vectors(reviews: str) -> str:
    """Embed each sentence as a 64-bucket vector of hashed token counts."""
    return f"""(
        SELECT * EXCLUDE (buckets), list_transform(
            range(64), lambda i: len(list_filter(buckets, lambda b: b = i))::DOUBLE) AS vector
        FROM (
            SELECT *,
                   list_transform({TOKENS}, lambda t: ('0x' || md5(t)[:8])::BIGINT % 64) AS buckets
            FROM {sentences(reviews)}))"""


def centrality(unit_vectors: str, group_keys: str, id_columns: str) -> str:
    """Add class statistics, mean distance and centrality rank (``place``) to every row.

    ``place`` is null for rows without a unit vector.
    """
    return f"""(
        WITH members AS MATERIALIZED (SELECT *, row_number() OVER () AS member FROM {unit_vectors}),
        totals AS (
            SELECT a.member, count(*) AS n_sentences, count(b.unit) AS n_usable,
                   fsum({DISTANCE}) AS total
            FROM members a JOIN members b USING ({group_keys}) GROUP BY a.member),
        means AS (
            SELECT *, total / nullif(n_sentences - 1, 0) AS mean
            FROM members JOIN totals USING (member))
        SELECT *, round(mean, 9) AS mean_distance,
               round(avg(mean) OVER (PARTITION BY {group_keys}), 9) AS avg_distance,
               CASE WHEN unit IS NOT NULL THEN row_number() OVER (
                   PARTITION BY {group_keys} ORDER BY unit IS NULL, round(mean, 9), {id_columns}) END AS place
        FROM means)"""


def center_report(unit_vectors: str, group_keys: str, id_columns: str) -> str:
    """Select each class's center (medoid) and its ten nearest neighbours."""
    return f"""(
        WITH ranked AS MATERIALIZED (SELECT * FROM {centrality(unit_vectors, group_keys, id_columns)})
        SELECT {group_keys}, (row_number() OVER (
                   PARTITION BY {group_keys} ORDER BY centrality > 1, distance, {id_columns}) - 1)::INT AS place,
               n_sentences, avg_distance, {id_columns}, distance
        FROM (
            SELECT a.* EXCLUDE (place), a.place AS centrality, round({DISTANCE}, 9) AS distance
            FROM ranked a JOIN ranked b USING ({group_keys}) WHERE b.place = 1 AND a.unit IS NOT NULL)
        QUALIFY place <= 10)"""


def profile(reviews: str) -> str:
    """Compute profile metrics for the reviews, in long format."""
    metric_queries = ["SELECT 'reviews', 1, NULL, count(*) FROM profiled"]
    for entity in ("customer", "product"):
        key = f"{entity}_id"
        ranked = f"""(
            SELECT row_number() OVER (ORDER BY review_count DESC, {key}) AS place,
                   {key}::VARCHAR, review_count
            FROM {counts("profiled", key)})"""
        metric_queries += [
            f"SELECT '{entity}s', 1, NULL, count(DISTINCT {key}) FROM profiled",
            f"SELECT 'median_per_{entity}', 1, NULL, {median_count('profiled', key)}",
            f"SELECT 'top_{entity}s', * FROM {ranked} WHERE place <= 10",
            f"SELECT 'max_per_{entity}', * FROM {ranked} WHERE place = 1",
        ]
    return f"""
        WITH profiled AS MATERIALIZED (SELECT * FROM {reviews})
        SELECT metric, place::INT AS place, entity_id, figure::DOUBLE AS metric_value
        FROM ({" UNION ALL ".join(metric_queries)}) AS t(metric, place, entity_id, figure)"""


CLASS_KEYS = "product_id, sentiment"
SENTENCE_IDS = "review_id, sentence_pos, sentence"
