"""DuckDB reference queries for the feature jobs."""

from candor.plans.common_sql import (
    LABELLED,
    LABELLED_POSTS,
    REVIEW_TERMS,
    WEIGHTS,
    vocabulary,
)

_TRAINING_FILTER = "fold BETWEEN 1 AND 4"


def _build_weight_ctes(fit_filter: str = "true") -> str:
    return f"{REVIEW_TERMS}, {vocabulary(f'SELECT review_id FROM reviews WHERE {fit_filter}')}, {WEIGHTS}"


def _build_category_ctes(columns: str, fit_filter: str = "true") -> str:
    """Build CTEs that unpivot `columns`, index the values in reviews matching `fit_filter`, and encode all reviews."""
    return f"""
    cells AS (
        SELECT review_id, fold, column_name, value
        FROM reviews UNPIVOT INCLUDE NULLS (value FOR column_name IN ({columns}))
    ),
    dictionary AS (
        SELECT
            column_name, value, count(*) AS n_rows,
            (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, value) - 1)::INTEGER AS value_index
        FROM cells WHERE value IS NOT NULL AND {fit_filter} GROUP BY column_name, value
    ),
    encoded AS (
        SELECT review_id, column_name, value_index, (
            SELECT greatest(count(*) - 1, 0) FROM dictionary d WHERE d.column_name = cells.column_name
        )::INTEGER AS vector_size
        FROM cells LEFT JOIN dictionary USING (column_name, value)
    )"""


def _build_label_index_subquery(from_clause: str) -> str:
    rank = "(row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INTEGER"
    return f"(SELECT label, {rank} AS label_index FROM {from_clause} GROUP BY label)"


TRAINING_SETS = f"""
WITH drawn AS (
    SELECT
        review_id,
        if(('0x' || md5('42:' || review_id)[:8])::BIGINT / 2 ^ 32 < 0.8, 'train', 'test') AS split,
        review,
        label
    FROM reviews WHERE {LABELLED}
)
SELECT drawn.*, label_index FROM drawn LEFT JOIN {_build_label_index_subquery("drawn WHERE split = 'train'")} USING (label)
"""

POSTS_WITH_LABELS = f"""
WITH {LABELLED_POSTS}
SELECT post_id, review, label, label_index FROM posts JOIN {_build_label_index_subquery("posts")} USING (label)
"""

LABEL_INDICES = f"""
WITH {_build_category_ctes("label", _TRAINING_FILTER)}
SELECT review_id, value_index AS label_index, value AS decoded_label FROM reviews LEFT JOIN dictionary ON value = label
"""

CATEGORY_INDICES = f"WITH {_build_category_ctes('reviewpolarity, source, label, hotel')} SELECT * FROM dictionary"

ONE_HOT_ENCODINGS = f"""
WITH {_build_category_ctes("reviewpolarity, hotel", _TRAINING_FILTER)}
SELECT *, CASE WHEN value_index < vector_size THEN value_index END AS active_slot FROM encoded
"""

TERM_COUNTS = f"WITH {_build_weight_ctes()} SELECT id AS review_id, term_index, n AS n_occurrences FROM weights"

TFIDF_WEIGHTS = f"WITH {_build_weight_ctes()} SELECT id AS review_id, term, tfidf, weight FROM weights"

FITTED_TEXT_WEIGHTS = f"""
WITH {_build_weight_ctes(_TRAINING_FILTER)}
SELECT id AS review_id, term_index, term, weight FROM weights WHERE weight <> 0
"""

ASSEMBLED_FEATURES = f"""
WITH {_build_weight_ctes()}, {_build_category_ctes("reviewpolarity, hotel")}
SELECT id AS review_id, term_index AS slot, weight AS value FROM weights WHERE weight <> 0
UNION ALL
SELECT
    review_id,
    (
        (SELECT count(*) FROM vocabulary)
        + if(column_name = 'hotel', (SELECT max(vector_size) FROM encoded WHERE column_name = 'reviewpolarity'), 0)
        + value_index
    )::INTEGER,
    1::DOUBLE
FROM encoded WHERE value_index < vector_size
"""
