"""Equivalent DuckDB queries for the corpus plans that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages WHERE page_id IS NOT NULL),
originals AS (
    SELECT *, CASE WHEN strlen(html) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM originals
"""

DEDUPLICATED_LINES = r"""
WITH split AS (
    SELECT doc_id, row_number() OVER () AS row_no,
           string_split(coalesce(text, ''), chr(10)) AS lines
    FROM documents WHERE doc_id IS NOT NULL),
lines AS (
    SELECT doc_id, row_no, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
    FROM lines),
judged AS (
    SELECT *, line_key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY line_key) >= 10 AS goes
    FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id, row_no
"""
