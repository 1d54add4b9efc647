"""DuckDB reference queries for the moderation jobs."""

from candor.plans.common_sql import LABELLED, LABELLED_POSTS, POSTS, SCORES, terms

POST_SCORES = f"""
WITH {POSTS}, {SCORES}
SELECT post_id, p_fake, if(p_fake > 0.5, 'fake', 'real') AS predicted_label FROM scored
"""

TUNED_FLAGS = f"""
WITH {POSTS}, {SCORES},
judged AS (SELECT label, p_fake FROM scored JOIN (WITH {LABELLED_POSTS} SELECT * FROM posts) USING (post_id)),
swept AS (
    SELECT
        range::INTEGER AS threshold_pct,
        (SELECT count(*) FROM judged WHERE label = 'fake' AND p_fake > range / 100) AS tp,
        (SELECT count(*) FROM judged WHERE label = 'real' AND p_fake > range / 100) AS fp,
        (SELECT count(*) FROM judged WHERE label = 'real') AS n_real
    FROM range(1, 101)
),
chosen AS (SELECT * FROM swept WHERE if(n_real = 0, threshold_pct = 50, 20 * fp <= n_real) ORDER BY 1 LIMIT 1)
SELECT post_id, p_fake, if(p_fake > threshold_pct / 100, 'fake', 'real') AS predicted_label, threshold_pct, tp, fp
FROM scored, chosen
"""

FLIPPED_FLAGS = f"""
WITH {POSTS}, {SCORES}
SELECT post_id, old.p_fake AS p_old, new.p_fake AS p_new, if(new.p_fake > 0.5, 'fake', 'real') AS new_label
FROM scored new JOIN all_scores old USING (post_id)
WHERE old.model_id = (SELECT model_id FROM saved_models ORDER BY model_id DESC LIMIT 1 OFFSET 1)
    AND (old.p_fake > 0.5) <> (new.p_fake > 0.5)
"""

FLAG_EXPLANATIONS = f"""
WITH {POSTS}, {SCORES}
SELECT
    post_id,
    (row_number() OVER (PARTITION BY post_id ORDER BY round(contribution, 9) DESC, term))::INTEGER AS term_rank,
    term,
    contribution
FROM scored JOIN contributions USING (model_id, post_id)
WHERE p_fake > 0.5 AND contribution > 0 QUALIFY term_rank <= 5
"""

MODERATION_QUEUE = f"""
WITH {POSTS}, {SCORES}
SELECT
    hotel,
    (row_number() OVER (PARTITION BY hotel ORDER BY round(p_fake, 9) DESC, post_id))::INTEGER AS queue_rank,
    post_id,
    p_fake
FROM scored
WHERE p_fake > 0.5 AND hotel IS NOT NULL AND post_id NOT IN (SELECT post_id FROM feed_labels WHERE {LABELLED})
QUALIFY queue_rank <= 10
"""

HOTEL_RATES = f"""
WITH {POSTS}, {SCORES}
SELECT
    hotel,
    hotel_name,
    count(*) AS n_posts,
    count(*) FILTER (p_fake > 0.5) AS n_flagged,
    n_flagged / n_posts AS flagged_share,
    count(*) FILTER (reviewpolarity = 'positive')
        / nullif(count(*) FILTER (reviewpolarity IN ('positive', 'negative')), 0) AS positive_share,
    count(*) FILTER (p_fake <= 0.5 AND reviewpolarity = 'positive')
        / nullif(count(*) FILTER (p_fake <= 0.5 AND reviewpolarity IN ('positive', 'negative')), 0)
        AS positive_share_kept
FROM scored LEFT JOIN hotels USING (hotel) GROUP BY hotel, hotel_name
"""

BURST_DAYS = f"""
WITH {POSTS}, {SCORES},
days AS (
    SELECT hotel, posted_at::DATE AS posted_day, count(*) AS n_posts, count(*) FILTER (p_fake > 0.5) AS n_flagged
    FROM scored WHERE hotel IS NOT NULL AND posted_at IS NOT NULL GROUP BY hotel, posted_day
),
aged AS (SELECT *, posted_day - min(posted_day) OVER (PARTITION BY hotel) AS age FROM days),
compared AS (
    SELECT * EXCLUDE (age), (
        SELECT coalesce(sum(n_flagged), 0) FROM days earlier
        WHERE earlier.hotel = aged.hotel AND aged.posted_day - earlier.posted_day BETWEEN 1 AND 28
    ) / least(age, 28) AS usual_flagged
    FROM aged WHERE age >= 7
)
SELECT *, (n_flagged - usual_flagged) / sqrt(usual_flagged + 1) AS burst_score FROM compared WHERE burst_score >= 3
"""

UNKNOWN_TERMS_BY_MONTH = f"""
WITH {POSTS}, {terms("posts", "post_id")},
known AS (SELECT term, true AS is_known FROM model_terms WHERE model_id = (SELECT max(model_id) FROM saved_models))
SELECT
    date_trunc('month', posted_at)::DATE AS posted_month,
    count(DISTINCT post_id) AS n_posts,
    count(term) AS n_terms,
    count(term) FILTER (is_known IS NULL) AS n_unknown,
    count(DISTINCT term) FILTER (is_known IS NULL) AS n_distinct_unknown,
    n_unknown / nullif(n_terms, 0) AS unknown_share
FROM posts LEFT JOIN terms ON id = post_id LEFT JOIN known USING (term) GROUP BY posted_month
"""

# Exact order statistics used to validate the approximate quantiles.
SORTED_SCORES_BY_SOURCE = f"""
WITH {POSTS}, {SCORES}
SELECT source, list(p_fake ORDER BY p_fake) AS scores FROM scored GROUP BY source
"""
