"""DuckDB reference queries for the audit jobs."""

from candor.plans.common_sql import LABELLED

REVIEW_COUNT_ROLLUP = """
SELECT
    (4 - bit_count(grouping(reviewpolarity, label, source, hotel)))::INTEGER AS depth,
    reviewpolarity, label, source, hotel,
    count(*) AS n_reviews,
    avg(length(review)) AS mean_chars
FROM reviews GROUP BY ROLLUP (reviewpolarity, label, source, hotel)
"""

CLASS_BALANCE = """
WITH cells AS (
    SELECT hotel, reviewpolarity, label
    FROM hotels, (VALUES ('negative'), ('positive')) p(reviewpolarity), (VALUES ('fake'), ('real')) l(label)
),
counts AS (
    SELECT hotel, reviewpolarity, label, count(review_id) AS n_reviews
    FROM cells LEFT JOIN reviews USING (hotel, reviewpolarity, label) GROUP BY ALL
)
SELECT
    *,
    greatest(20 - n_reviews, 0) AS shortfall,
    n_reviews > 0 AND count(DISTINCT n_reviews) OVER (PARTITION BY hotel) = 1 AS hotel_balanced
FROM counts
"""

FOLD_INTEGRITY = """
WITH folds AS (
    SELECT hotel, CASE WHEN fold BETWEEN 1 AND 5 THEN fold END AS fold FROM reviews WHERE hotel IS NOT NULL
),
main AS (
    SELECT hotel, fold AS main_fold FROM folds WHERE fold IS NOT NULL GROUP BY hotel, fold
    QUALIFY row_number() OVER (PARTITION BY hotel ORDER BY count(*) DESC, fold) = 1
)
SELECT
    hotel,
    count(*) AS n_reviews,
    count(*) FILTER (fold IS NULL) AS n_invalid,
    count(DISTINCT fold)::INTEGER AS n_folds,
    main_fold,
    count(*) FILTER (fold <> main_fold) AS n_stray,
    n_folds = 1 AND n_invalid = 0 AS is_sound
FROM folds LEFT JOIN main USING (hotel) GROUP BY hotel, main_fold
"""

LABEL_LEAKAGE = f"""
WITH labelled AS (SELECT * FROM reviews WHERE {LABELLED}),
cells AS (
    SELECT column_name, value, label, count(*) AS n
    FROM labelled UNPIVOT INCLUDE NULLS (value FOR column_name IN (reviewpolarity, source, hotel)) GROUP BY ALL
)
SELECT
    column_name,
    count(*) AS n_values,
    count(*) FILTER (n_labels = 1) AS n_pure_values,
    sum(commoner) / (SELECT count(*) FROM labelled) AS lookup_accuracy,
    (SELECT max(n) / sum(n) FROM (SELECT count(*) AS n FROM labelled GROUP BY label)) AS majority_accuracy
FROM (SELECT column_name, count(*) AS n_labels, max(n) AS commoner FROM cells GROUP BY column_name, value)
GROUP BY column_name
"""
