"""DuckDB reference queries for the jobs in `splits`."""

from tallyloom.plans.common_sql import FOLD_EXPR

_NUMBERED = """
numbered AS (
    SELECT *, CASE WHEN user_id IS NOT NULL
        THEN row_number() OVER (PARTITION BY user_id ORDER BY line_no) END AS user_position
    FROM ratings
)"""

KFOLD_SPLIT = f"SELECT *, {FOLD_EXPR} AS fold FROM ratings"

HOLDOUT_SPLIT = f"""
WITH {_NUMBERED}
SELECT *, if(user_position BETWEEN 1 AND 10, 'test', 'train') AS split_a,
       if(user_position BETWEEN 11 AND 20, 'test', 'train') AS split_b
FROM numbered
"""

HOLDOUT_SPLIT_CAPPED = f"""
WITH {_NUMBERED},
spending AS (
    SELECT *, count(*) FILTER (user_position <= 10) OVER (ORDER BY line_no) AS spent,
           count(*) OVER () // 10 AS budget
    FROM numbered
)
SELECT line_no, user_id, movie_id, rating, rated_at,
       if(user_position <= 10 AND (budget <= 0 OR spent <= budget), 'test', 'train') AS split
FROM spending
"""

FOLD_SUMMARY = f"""
WITH folded AS MATERIALIZED ({KFOLD_SPLIT})
SELECT fold, count(*) AS test_rows,
       (SELECT count(*) FROM folded o WHERE o.fold <> t.fold) AS train_rows,
       count(user_id) FILTER (NOT EXISTS (
           FROM folded o WHERE o.fold <> t.fold AND o.user_id = t.user_id)) AS cold_user_rows,
       count(movie_id) FILTER (NOT EXISTS (
           FROM folded o WHERE o.fold <> t.fold AND o.movie_id = t.movie_id)) AS cold_movie_rows,
       avg(rating) AS test_mean,
       (SELECT avg(rating) FROM folded o WHERE o.fold <> t.fold) AS train_mean
FROM folded t
GROUP BY fold
"""
