"""DuckDB reference queries for the corpus jobs that can be expressed in SQL. Not optimized for scale."""

EXACT_DUPLICATES_SQL = r"""
WITH stripped AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS n_chars,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
),
grouped AS (
    SELECT
        doc_id,
        first_value(doc_id) OVER (PARTITION BY content ORDER BY n_chars DESC, doc_id) AS keep_id,
        count(*) OVER (PARTITION BY content) AS group_size,
        sha256(content) AS text_sha256
    FROM stripped
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM grouped
"""

QUALITY_FILTER_SQL = r"""
WITH cut AS (
    SELECT
        doc_id,
        coalesce(text, '') AS content,
        regexp_extract_all(content, '[^\x20\x09-\x0D]+') AS words,
        regexp_extract_all(content, '[^\n]*[^\x20\x09-\x0D][^\n]*') AS lines
    FROM documents
),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM cut),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed
),
marked AS (SELECT *, len(five) = 5 AND count(*) OVER (PARTITION BY doc_id, five) > 1 AS starts_repeat FROM ahead),
covered AS (
    SELECT *, bool_or(starts_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS in_repeat FROM marked
),
word_counts AS (
    SELECT
        doc_id,
        count(*) FILTER (in_repeat) AS n_repeat_words,
        count(*) FILTER (word = five[2]) AS n_echo_words,
        count(*) FILTER (NOT regexp_matches(word, '\pL')) AS n_letterless_words
    FROM cut LEFT JOIN covered USING (doc_id) GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    length(regexp_replace(content, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(content, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT (
        base_failed
        OR n_dup_lines > 2 AND 100 * n_dup_lines > 30 * len(lines)
        OR 100 * n_echo_words > 30 * n_words
        OR 100 * n_symbols > 10 * n_words
        OR 100 * len(regexp_extract_all(content, '\p{Lu}{2,}')) > 50 * n_words
        OR 100 * n_letterless_words > 70 * n_words
        OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words
    ) AS kept
FROM cut JOIN word_counts USING (doc_id)
"""
