"""DuckDB reference queries for the bronze jobs."""

from candor.plans.common_sql import CORRECTED_REVIEWS, POSTS

_SNO = "row_number() OVER (ORDER BY reviewpolarity NULLS FIRST, label NULLS FIRST, source NULLS FIRST, review_id)"

WORKING_SET = f"SELECT {_SNO} AS sno, review_id, review, label FROM reviews"

APPENDED_TABLE = f"""
WITH {POSTS}
SELECT {_SNO} AS sno, review_id, NULL::BIGINT AS post_id, review, reviewpolarity, label, source FROM reviews
UNION ALL
SELECT
    (SELECT count(*) FROM reviews) + row_number() OVER (ORDER BY received_at, post_id),
    NULL, post_id, review, reviewpolarity, NULL, source
FROM posts
"""

MERGED_TABLE = (
    f"WITH {CORRECTED_REVIEWS} SELECT * EXCLUDE (last_change_id) FROM corrected"
)

AUDIT_TRAIL = """
WITH changes AS (
    SELECT *, date_trunc('month', changed_at)::DATE AS month
    FROM review_changes WHERE change_type IN ('upsert', 'delete')
),
versions AS (
    SELECT 0 AS version_no, NULL::DATE AS change_month
    UNION ALL
    SELECT (row_number() OVER (ORDER BY month))::INTEGER, month FROM (SELECT DISTINCT month FROM changes)
),
states AS (
    SELECT version_no, review_id, label, (review, reviewpolarity, source, label, hotel, fold) AS content
    FROM versions JOIN (SELECT * FROM changes UNION ALL BY NAME SELECT *, 'upsert' AS change_type FROM reviews)
        ON month IS NULL OR month <= change_month
    QUALIFY change_type = 'upsert'
        AND row_number() OVER (
            PARTITION BY version_no, review_id ORDER BY changed_at DESC NULLS LAST, change_id DESC
        ) = 1
),
steps AS (
    SELECT
        coalesce(new.version_no, old.version_no + 1) AS version_no,
        old.review_id AS old_id,
        new.review_id AS new_id,
        new.label,
        old.content IS DISTINCT FROM new.content AS differs
    FROM states new FULL JOIN states old ON new.review_id = old.review_id AND new.version_no = old.version_no + 1
)
SELECT
    version_no,
    change_month,
    count(new_id) AS n_rows,
    count(new_id) FILTER (label = 'fake') AS n_fake,
    count(new_id) FILTER (old_id IS NULL) AS n_added,
    count(old_id) FILTER (new_id IS NULL) AS n_removed,
    count(new_id) FILTER (old_id IS NOT NULL AND differs) AS n_changed
FROM versions LEFT JOIN steps USING (version_no)
GROUP BY ALL
"""
