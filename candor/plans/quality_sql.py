"""DuckDB reference queries for the model quality jobs."""

from candor.plans.common_sql import CONFUSION, LABELLED_POSTS, SCORES, WEIGHTED_F1

F1_PER_CLASS = f"""
WITH {LABELLED_POSTS}, {SCORES},
outcomes AS (SELECT label AS truth, if(p_fake > 0.5, 'fake', 'real') AS predicted FROM scored),
classes AS (
    SELECT
        label,
        count(*) FILTER (truth = label) AS support,
        count(*) FILTER (truth = label AND predicted = label) AS tp,
        count(*) FILTER (truth <> label AND predicted = label) AS fp,
        count(*) FILTER (truth = label AND predicted <> label) AS fn,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
    FROM (VALUES ('fake'), ('real')) labels(label) LEFT JOIN outcomes ON true GROUP BY label
)
SELECT *, sum(f1 * support) OVER () / greatest(sum(support) OVER (), 1) AS weighted_f1 FROM classes
"""

F1_PER_SLICE = f"""
WITH {LABELLED_POSTS}, {SCORES}
SELECT column_name, value, tp + fp + fn + tn AS n_posts, tp + tn AS n_correct, {WEIGHTED_F1} AS weighted_f1
FROM (
    SELECT column_name, value, {CONFUSION}
    FROM scored UNPIVOT INCLUDE NULLS (value FOR column_name IN (hotel, source, reviewpolarity))
    GROUP BY column_name, value
)
"""

OUTCOMES_PER_THRESHOLD = f"""
WITH {LABELLED_POSTS}, {SCORES}
SELECT
    pct::INTEGER AS threshold_pct,
    count(*) FILTER (label = 'fake' AND p_fake > pct / 100) AS tp,
    count(*) FILTER (label = 'real' AND p_fake > pct / 100) AS fp,
    count(*) FILTER (label = 'fake' AND p_fake <= pct / 100) AS fn,
    count(*) FILTER (label = 'real' AND p_fake <= pct / 100) AS tn,
    tp / nullif(tp + fp, 0) AS fake_precision,
    tp / nullif(tp + fn, 0) AS fake_recall
FROM range(1, 100) thresholds(pct) LEFT JOIN scored ON true GROUP BY pct
"""

CALIBRATION = f"""
WITH {LABELLED_POSTS}, {SCORES}
SELECT
    least(floor(10 * p_fake), 9)::INTEGER AS score_bin,
    count(*) AS n_posts,
    count(*) FILTER (label = 'fake') AS n_fake,
    avg(p_fake) AS mean_p_fake,
    avg((p_fake - if(label = 'fake', 1, 0)) ^ 2) AS mean_squared_error
FROM scored GROUP BY score_bin
"""

WORST_ERRORS = f"""
WITH {LABELLED_POSTS}, {SCORES}
SELECT label, (row_number() OVER (ORDER BY round(p_fake, 9) DESC, post_id))::INTEGER AS error_rank, post_id, p_fake
FROM scored WHERE label = 'real' AND p_fake > 0.5 QUALIFY error_rank <= 100
UNION ALL
SELECT label, (row_number() OVER (ORDER BY round(p_fake, 9), post_id))::INTEGER AS error_rank, post_id, p_fake
FROM scored WHERE label = 'fake' AND p_fake <= 0.5 QUALIFY error_rank <= 100
"""

MODEL_COMPARISON = f"""
WITH {LABELLED_POSTS}, {SCORES},
outcomes AS (SELECT model_id, {CONFUSION} FROM saved_models LEFT JOIN all_scores USING (model_id) GROUP BY model_id),
pairs AS (
    SELECT model_id, avg((sign(round(fake.p_fake, 9) - round(genuine.p_fake, 9)) + 1) / 2) AS roc_auc
    FROM all_scores fake JOIN all_scores genuine USING (model_id)
    WHERE fake.label = 'fake' AND genuine.label = 'real' GROUP BY model_id
)
SELECT model_id, tp + fp + fn + tn AS n_posts, {WEIGHTED_F1} AS weighted_f1, roc_auc
FROM outcomes LEFT JOIN pairs USING (model_id)
"""
