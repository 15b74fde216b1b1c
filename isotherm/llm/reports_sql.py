"""DuckDB equivalents of the reports expressible in SQL. Each queries a view named ``documents``."""

EXACT_DEDUP = r"""
WITH normalized AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalized
WINDOW equal AS (PARTITION BY text)
"""

SUBSTRING_DEDUP = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
        len(words) AS total
    FROM split
), windows AS (
    SELECT doc_id, place, array_to_string(list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
    ), ' ') AS passage
    FROM numbered QUALIFY place + 49 <= total
), lost AS (
    SELECT doc_id, place, true AS is_lost FROM windows
    QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
), marked AS (
    SELECT doc_id, place, word, count(is_lost) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) > 0 AS removed
    FROM numbered LEFT JOIN lost USING (doc_id, place)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""
