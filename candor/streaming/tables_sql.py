"""DuckDB SQL for the expected output of the streaming table update jobs after all input is processed."""

from candor.plans.common_sql import (
    CORRECTED_REVIEWS,
    POSTS,
    REVIEW_LINES,
    terms,
    vocabulary,
)

INGESTED_REVIEWS = (
    f"WITH {REVIEW_LINES} SELECT * EXCLUDE (modified_at) FROM review_lines"
)

REVIEWS_WITH_LAST_CHANGE = f"WITH {CORRECTED_REVIEWS} SELECT * FROM corrected"

FEED_VOCABULARY = f"""
WITH {POSTS}, {terms("posts", "post_id")}, {vocabulary("SELECT post_id FROM posts")}
SELECT * FROM vocabulary
"""
