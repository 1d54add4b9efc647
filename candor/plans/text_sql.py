"""DuckDB reference queries for the text preprocessing jobs."""

from candor.plans.common_sql import REVIEW_TERMS, TOKEN

_STAGE_COLUMNS = {
    "tokens": "token",
    "clean_tokens": "clean",
    "normalized": "normal",
    "lemmatized": "term",
}

# One row per token, with its value after each later stage (null once the token is dropped).
_STAGES = f"""
    stages AS (
        SELECT review_id, position, token, clean, normal, coalesce(lemma, normal) AS term
        FROM (
            SELECT
                *,
                CASE WHEN lower(token) NOT IN (SELECT lower(word) FROM stop_words) THEN token END AS clean,
                CASE WHEN lower(token) NOT IN (SELECT lower(word) FROM stop_words)
                    THEN nullif(lower(regexp_replace(token, '[^A-Za-z0-9_]', '', 'g')), '') END AS normal
            FROM (
                SELECT review_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
                FROM (SELECT review_id, regexp_extract_all(review, '{TOKEN}') AS tokens FROM reviews)
            )
        ) LEFT JOIN lemmas ON form = normal
    )"""


def _build_per_review_query(
    columns: str, rows: str = _STAGES, join: str = "stages USING (review_id)"
) -> str:
    return f"WITH {rows} SELECT review_id, {columns} FROM reviews LEFT JOIN {join} GROUP BY review_id"


def _build_string_agg(column: str) -> str:
    return f"coalesce(string_agg({column}, ' ' ORDER BY position), '')"


TOKENS = _build_per_review_query(
    f"count(token)::INTEGER AS n_tokens, {_build_string_agg('token')} AS tokens"
)

CLEAN_TOKENS = _build_per_review_query(
    "count(clean)::INTEGER AS n_kept, (count(token) - count(clean))::INTEGER AS n_dropped, "
    f"{_build_string_agg('clean')} AS clean_tokens"
)

NORMALIZED_TOKENS = _build_per_review_query(
    f"count(normal)::INTEGER AS n_tokens, {_build_string_agg('normal')} AS normalized"
)

LEMMATIZED_TOKENS = _build_per_review_query(
    "count(term)::INTEGER AS n_terms, (count(*) FILTER (term <> form))::INTEGER AS n_changed, "
    f"{_build_string_agg('term')} AS lemmatized",
    rows=REVIEW_TERMS,
    join="terms ON id = review_id",
)

STAGE_PROFILE = f"WITH {_STAGES}" + " UNION ALL ".join(f"""
    SELECT
        '{stage}' AS stage,
        count({column}) AS n_tokens,
        count(DISTINCT {column}) AS n_distinct,
        (SELECT count(*) FROM reviews) - count(DISTINCT review_id) AS n_empty_reviews,
        (SELECT coalesce(max(n), 0) FROM (SELECT count({column}) AS n FROM stages GROUP BY review_id)) AS max_tokens
    FROM stages WHERE {column} IS NOT NULL
    """ for stage, column in _STAGE_COLUMNS.items())

DERIVED_LEMMAS = f"""
WITH {REVIEW_TERMS},
words AS (SELECT form, count(*) AS n FROM terms WHERE regexp_full_match(form, '[a-z]+') GROUP BY form),
stems AS (
    SELECT *, CASE WHEN form LIKE '%ed' THEN form[:-3] WHEN form LIKE '%ing' THEN form[:-4] END AS stem FROM words
),
candidates AS (
    SELECT form, n, unnest([
        if(form LIKE '%ies' OR form LIKE '%ied', form[:-4] || 'y', NULL),
        stem || 'e',
        stem,
        if(form LIKE '%es', form[:-3], NULL),
        if(form LIKE '%s' AND form NOT LIKE '%ss', form[:-2], NULL),
        if(stem[-1] = stem[-2], stem[:-2], NULL)
    ]) AS lemma
    FROM stems
)
SELECT candidates.form, lemma, candidates.n AS n_form, words.n AS n_lemma
FROM candidates JOIN words ON lemma = words.form WHERE length(lemma) >= 3
QUALIFY row_number() OVER (PARTITION BY candidates.form ORDER BY words.n DESC, lemma) = 1
"""
