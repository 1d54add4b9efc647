"""DuckDB SQL for the expected output of the streaming scoring jobs after all input is processed."""

from candor.plans.common_sql import CONFUSION, LABELLED_POSTS, POSTS, SCORES
from candor.plans.moderation_sql import POST_SCORES

# Streaming and batch routing produce the same final result.
ROUTED_POSTS = POST_SCORES

DAILY_FLAGS = f"""
WITH {POSTS}, {SCORES}
SELECT
    hotel,
    posted_at::DATE AS posted_day,
    count(*) AS n_posts,
    count(*) FILTER (p_fake > 0.5) AS n_flagged,
    avg(p_fake) AS mean_p_fake
FROM scored WHERE posted_at IS NOT NULL GROUP BY hotel, posted_day
"""

DAILY_CONFUSION = f"""
WITH {LABELLED_POSTS}, {SCORES}
SELECT received_at::DATE AS received_day, {CONFUSION} FROM scored GROUP BY received_day
"""
