"""Shared DuckDB SQL fragments. Each defines one or more CTEs for a WITH clause.

The SQL is a reference implementation that favors clarity over scalability. It is deliberately
independent of the Spark code it validates.
"""

SPACE = r" \t\n\x0B\f\r"
WORD = rf"[\p{{L}}\p{{N}}_](?:[^{SPACE}]*[\p{{L}}\p{{N}}_])?"
TOKEN = rf"{WORD}|[^{SPACE}\p{{L}}\p{{N}}_]+"
REVIEW_PATH = r"(negative|positive)_polarity/(deceptive|truthful)_from_([A-Za-z]+)/fold[^/]*/[^/.][^/]*\.txt"
LABELLED = "label IN ('fake', 'real')"


def terms(source_table: str, id_column: str, cte_name: str = "terms") -> str:
    """Build a CTE with one row per term occurrence: document `id`, `position`, `form` and `term`."""
    return f"""
    {cte_name} AS (
        SELECT id, position, form, coalesce(lemma, form) AS term
        FROM (
            SELECT id, position, lower(regexp_replace(token, '[^A-Za-z0-9_]', '', 'g')) AS form
            FROM (
                SELECT id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS position
                FROM (SELECT {id_column} AS id, regexp_extract_all(review, '{WORD}') AS tokens FROM {source_table})
            )
            WHERE lower(token) NOT IN (SELECT lower(word) FROM stop_words)
        ) LEFT JOIN lemmas USING (form)
        WHERE form <> ''
    )"""


def vocabulary(fit_ids_query: str, size: int = 10_000) -> str:
    """Build the `vocabulary` CTE: the most frequent terms in the documents selected by `fit_ids_query`."""
    return f"""
    vocabulary AS (
        SELECT
            (row_number() OVER (ORDER BY count(*) DESC, term) - 1)::INTEGER AS term_index,
            term,
            count(*) AS n_occurrences,
            count(DISTINCT id) AS doc_freq,
            ln(((SELECT count(*) FROM ({fit_ids_query})) + 1) / (count(DISTINCT id) + 1)) AS idf
        FROM terms WHERE id IN ({fit_ids_query})
        GROUP BY term QUALIFY term_index < {size}
    )"""


CORRECTED_REVIEWS = """
    deciding AS (
        SELECT * FROM review_changes WHERE change_type IN ('upsert', 'delete')
        QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY changed_at DESC, change_id DESC) = 1
    ),
    corrected AS (
        SELECT review_id, review, reviewpolarity, source, label, hotel, fold, NULL::BIGINT AS last_change_id
        FROM reviews WHERE review_id NOT IN (SELECT review_id FROM deciding)
        UNION ALL
        SELECT review_id, review, reviewpolarity, source, label, hotel, fold, change_id
        FROM deciding WHERE change_type = 'upsert'
    )"""

REVIEW_TERMS = terms("reviews", "review_id")

WEIGHTS = """
    weights AS (
        SELECT *, coalesce(tfidf / nullif(sqrt(sum(tfidf * tfidf) OVER (PARTITION BY id)), 0), 0) AS weight
        FROM (
            SELECT id, term_index, term, count(*) AS n, count(*) * idf AS tfidf
            FROM terms JOIN vocabulary USING (term) GROUP BY id, term_index, term, idf
        )
    )"""

REVIEW_LINES = rf"""
    review_lines AS (
        SELECT * FROM (
            SELECT
                file_path,
                modified_at,
                unnest(regexp_split_to_array(file_text, '\r\n|\r|\n')) AS review,
                regexp_extract(file_path, '{REVIEW_PATH}', 1) AS reviewpolarity,
                lower(regexp_extract(file_path, '{REVIEW_PATH}', 3)) AS source,
                if(regexp_extract(file_path, '{REVIEW_PATH}', 2) = 'deceptive', 'fake', 'real') AS label
            FROM corpus_files WHERE regexp_full_match(file_path, '{REVIEW_PATH}')
        ) WHERE NOT regexp_full_match(review, '[ \t]*')
    )"""

POSTS = """
    posts AS (SELECT DISTINCT * FROM review_feed)"""

LABELLED_POSTS = f"""
    posts AS (
        SELECT * FROM (SELECT DISTINCT * FROM review_feed) JOIN (
            SELECT post_id, label FROM feed_labels WHERE {LABELLED}
            QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY labelled_at DESC, label) = 1
        ) USING (post_id)
    )"""

# Requires a `posts` CTE. Defines `contributions` and `all_scores` for every model, and `scored` for the current one.
SCORES = f"""
    {terms("posts", "post_id")},
    contributions AS (
        SELECT
            model_id, id AS post_id, term,
            coefficient * x / nullif(sqrt(sum(x * x) OVER (PARTITION BY model_id, id)), 0) AS contribution
        FROM (
            SELECT model_id, id, term, coefficient, count(*) * idf AS x
            FROM terms JOIN model_terms USING (term) GROUP BY model_id, id, term, coefficient, idf
        )
    ),
    all_scores AS (
        SELECT posts.*, saved_models.model_id, 1 / (1 + exp(-intercept - (
            SELECT coalesce(sum(contribution), 0) FROM contributions
            WHERE contributions.model_id = saved_models.model_id AND contributions.post_id = posts.post_id
        ))) AS p_fake
        FROM posts, saved_models
    ),
    scored AS (SELECT * FROM all_scores WHERE model_id = (SELECT max(model_id) FROM saved_models))"""

# Select-list fragments: confusion matrix counts from `label` and `p_fake`, and weighted F1 from those counts.
CONFUSION = """
    count(*) FILTER (label = 'fake' AND p_fake > 0.5) AS tp,
    count(*) FILTER (label = 'real' AND p_fake > 0.5) AS fp,
    count(*) FILTER (label = 'fake' AND p_fake <= 0.5) AS fn,
    count(*) FILTER (label = 'real' AND p_fake <= 0.5) AS tn"""

WEIGHTED_F1 = """
    ((tp + fn) * 2 * tp / greatest(2 * tp + fp + fn, 1) + (tn + fp) * 2 * tn / greatest(2 * tn + fp + fn, 1))
    / nullif(tp + fp + fn + tn, 0)"""
