"""DuckDB reference queries for the corpus jobs."""

from candor.plans.common_sql import REVIEW_LINES, REVIEW_PATH

RAW_TABLE = f"WITH {REVIEW_LINES} SELECT review, reviewpolarity, source, label FROM review_lines"

LINES_PER_LANDING = f"""
WITH {REVIEW_LINES}
SELECT
    reviewpolarity, source, label,
    count(*) FILTER (modified_at < '2024-05-01') AS rows_before,
    count(*) AS rows_after
FROM review_lines GROUP BY ALL
"""

COMPACTED_FILES = r"""
SELECT file_path, file_text, strlen(file_text) AS n_bytes
FROM corpus_files
WHERE file_text <> ''
    AND length(file_path) <= 255
    AND regexp_full_match(file_path, '([A-Za-z][A-Za-z0-9_]*/)*[A-Za-z0-9_ .-]+\.[A-Za-z]+')
    AND regexp_full_match(split_part(file_path, '/', -1), '[^._].*\.txt')
"""

PATH_FIELDS = r"""
WITH parsed AS (
    SELECT
        file_path,
        regexp_extract(split_part(file_path, '/', -2), '^fold([0-9]{1,9})$', 1) AS fold,
        regexp_extract(split_part(file_path, '/', -1), '^([dt])_([a-z]+)_([0-9]{1,18})\.txt$', ['c', 'h', 'i']) AS name
    FROM corpus_files
)
SELECT
    file_path,
    nullif(fold, '')::INTEGER AS fold,
    nullif(name.c, '') AS class_code,
    nullif(name.h, '') AS hotel,
    nullif(name.i, '')::BIGINT AS seq,
    hotel_name
FROM parsed LEFT JOIN hotels ON hotels.hotel = nullif(name.h, '')
"""

FILE_STATUS = rf"""
WITH files AS (
    SELECT *, regexp_full_match(file_path, '{REVIEW_PATH}') AS is_review, string_split(file_path, '/') AS parts
    FROM corpus_files
)
SELECT file_path, CASE
    WHEN NOT is_review THEN 'not_review'
    WHEN parts[3] NOT IN ('fold1', 'fold2', 'fold3', 'fold4', 'fold5') THEN 'bad_fold'
    WHEN NOT regexp_full_match(parts[4], '[dt]_[a-z]+_[0-9]+\.txt') THEN 'bad_name'
    WHEN parts[4][1] <> parts[2][1] THEN 'class_mismatch'
    WHEN split_part(parts[4], '_', 2) NOT IN (SELECT hotel FROM hotels) THEN 'unknown_hotel'
    WHEN file_text IS NULL OR regexp_full_match(file_text, '[ \t\r\n]*') THEN 'no_text'
    WHEN count(*) OVER (PARTITION BY is_review, parts[1], parts[2], parts[4]) > 1 THEN 'name_clash'
    ELSE 'ok'
END AS status
FROM files
"""
