"""DuckDB reference queries for the training jobs that do not require a solver."""

from candor.plans.common_sql import SCORES

REVIEW_SCORES = f"""
WITH posts AS (SELECT review_id AS post_id, review FROM reviews), {SCORES}
SELECT post_id AS review_id, model_id, p_fake, if(p_fake > 0.5, 'fake', 'real') AS predicted_label FROM scored
"""
