"""DuckDB reference queries for the jobs in `feed`."""

from tallyloom.plans.common_sql import FEED_CTE

RATING_FEED_LOAD = f"""
WITH {FEED_CTE}
SELECT line_no, status, user_id, movie_id, rating, rated_at
FROM verdicts LEFT JOIN feed USING (line_no)
"""

RATINGS_UPSERT = f"""
WITH {FEED_CTE},
candidates AS (
    SELECT *, true AS from_feed FROM feed
    UNION ALL
    SELECT line_no, user_id, movie_id, rating, rated_at, false FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
)
SELECT user_id, movie_id, rating, rated_at,
       CASE WHEN NOT from_feed THEN 'kept'
            WHEN bool_and(from_feed) OVER (PARTITION BY user_id, movie_id) THEN 'inserted'
            ELSE 'updated' END AS outcome
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY user_id, movie_id
    ORDER BY rated_at DESC NULLS LAST, from_feed DESC, line_no DESC) = 1
"""
