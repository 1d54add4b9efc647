"""DuckDB reference queries for the vocabulary jobs."""

from candor.plans.common_sql import (
    CORRECTED_REVIEWS,
    LABELLED,
    REVIEW_TERMS,
    WORD,
    terms,
    vocabulary,
)

_VOCABULARY = f"{REVIEW_TERMS}, {vocabulary('SELECT review_id FROM reviews')}"

TOP_TERMS = f"WITH {_VOCABULARY} SELECT term_index, term, n_occurrences FROM vocabulary"

INVERSE_DOC_FREQUENCIES = (
    f"WITH {_VOCABULARY} SELECT term, doc_freq, idf FROM vocabulary"
)

FOLD_VOCABULARIES = f"WITH {REVIEW_TERMS}" + " UNION ALL ".join(f"""
    SELECT * FROM (
        WITH {vocabulary(f"SELECT review_id FROM reviews WHERE fold BETWEEN 1 AND 5 AND fold <> {fold}")}
        SELECT {fold} AS held_out_fold, term_index, term, doc_freq, idf FROM vocabulary
    )""" for fold in range(1, 6))

LANGUAGE_VOCABULARIES = rf"""
SELECT
    lang,
    (row_number() OVER (PARTITION BY lang ORDER BY count(*) DESC, term) - 1)::INTEGER AS term_index,
    term,
    count(*) AS n_occurrences,
    count(DISTINCT doc_id) AS doc_freq
FROM (
    SELECT lang, doc_id, lower(regexp_replace(token, '[^\p{{L}}\p{{N}}_]', '', 'g')) AS term
    FROM (SELECT lang, doc_id, unnest(regexp_extract_all(text, '{WORD}')) AS token FROM documents)
)
GROUP BY lang, term QUALIFY term_index < 10000
"""

SIZE_COVERAGE = f"""
WITH {REVIEW_TERMS}, {vocabulary("SELECT review_id FROM reviews WHERE fold BETWEEN 1 AND 4", 20_000)},
held_out AS (
    SELECT id, term_index FROM terms LEFT JOIN vocabulary USING (term)
    WHERE id IN (SELECT review_id FROM reviews WHERE fold = 5)
)
SELECT
    vocab_size,
    least(vocab_size, (SELECT count(*) FROM vocabulary))::INTEGER AS n_terms,
    count(id) AS n_covered,
    count(id) / nullif((SELECT count(*) FROM held_out), 0) AS coverage,
    (SELECT count(*) FROM reviews WHERE fold = 5) - count(DISTINCT id) AS n_empty_reviews
FROM (VALUES (1000), (2000), (5000), (10000), (20000)) sizes(vocab_size) LEFT JOIN held_out ON term_index < vocab_size
GROUP BY vocab_size
"""

CLASS_CONTRAST = f"""
WITH {REVIEW_TERMS}, {vocabulary(f"SELECT review_id FROM reviews WHERE {LABELLED}")},
holders AS (
    SELECT
        term,
        count(DISTINCT id) FILTER (label = 'fake') AS n_fake,
        count(DISTINCT id) FILTER (label = 'real') AS n_real,
        (SELECT count(*) FROM reviews WHERE label = 'fake')::DOUBLE AS f,
        (SELECT count(*) FROM reviews WHERE label = 'real')::DOUBLE AS r
    FROM terms JOIN reviews ON id = review_id WHERE term IN (SELECT term FROM vocabulary) GROUP BY term
)
SELECT
    term, n_fake, n_real,
    ((n_fake + 1) / (f + 2)) / ((n_real + 1) / (r + 2)) AS rate_ratio,
    coalesce(
        (f + r) * (n_fake * r - n_real * f) ^ 2 / nullif(f * r * (n_fake + n_real) * (f + r - n_fake - n_real), 0), 0
    ) AS chi_square
FROM holders
"""

HOTEL_TERMS = f"""
WITH {REVIEW_TERMS},
weights AS (
    SELECT term, ln(((SELECT count(*) FROM reviews) + 1) / (count(DISTINCT id) + 1)) AS idf FROM terms GROUP BY term
)
SELECT
    hotel,
    (row_number() OVER (PARTITION BY hotel ORDER BY round(count(*) * idf, 9) DESC, term))::INTEGER AS term_rank,
    term,
    count(*) AS n_occurrences,
    count(*) * idf AS score
FROM terms JOIN reviews ON id = review_id JOIN weights USING (term)
WHERE hotel IS NOT NULL GROUP BY hotel, term, idf QUALIFY term_rank <= 10
"""

REFRESHED_TERM_STATS = f"""
WITH {CORRECTED_REVIEWS}, {terms("reviews", "review_id", "old_terms")}, {terms("corrected", "review_id", "new_terms")}
SELECT
    term,
    count(DISTINCT id) FILTER (NOT is_new) AS doc_freq_before,
    count(DISTINCT id) FILTER (is_new) AS doc_freq,
    count(*) FILTER (is_new) AS n_occurrences,
    ln(((SELECT count(*) FROM corrected) + 1) / (doc_freq + 1)) AS idf
FROM (SELECT *, false AS is_new FROM old_terms UNION ALL SELECT *, true FROM new_terms)
GROUP BY term
"""

# Exact values used to validate the two approximate jobs.
EXACT_DISTINCT_TERMS = f"""
WITH {REVIEW_TERMS}
SELECT
    if(grouping(hotel) = 1, 'corpus', 'hotel') AS scope,
    hotel,
    count(DISTINCT review_id) AS n_reviews,
    count(term) AS n_occurrences,
    count(DISTINCT term) AS n_terms
FROM reviews LEFT JOIN terms ON id = review_id GROUP BY ROLLUP (hotel)
"""

EXACT_TERM_OCCURRENCES = f"WITH {REVIEW_TERMS} SELECT term, count(*) AS n_occurrences FROM terms GROUP BY term"
