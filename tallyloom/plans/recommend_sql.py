"""DuckDB reference queries for the jobs in `recommend`."""

from tallyloom.plans.common_sql import (
    COSINE_EXPR,
    CURRENT_RATINGS_CTE,
    FOLD_EXPR,
    MATRIX_NEIGHBOURS_CTE,
    NEIGHBOURS_CTE,
)

_HOLDOUT_CTE = f"""{CURRENT_RATINGS_CTE},
marked AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS given,
           given >= 20 AND row_number() OVER (PARTITION BY user_id ORDER BY line_no) <= 10 AS tested
    FROM current
)"""

_RECOMMENDATIONS_SQL = """
candidates AS (
    SELECT user_id, similar_id AS movie_id, sum(score * rating) AS weight, count(*) AS sources
    FROM matrix JOIN neighbours USING (movie_id)
    WHERE place <= 10
    GROUP BY 1, 2
)
SELECT user_id, row_number() OVER (
           PARTITION BY user_id ORDER BY round(weight, 6) DESC, movie_id)::INT AS place,
       movie_id, weight, sources
FROM candidates ANTI JOIN matrix USING (user_id, movie_id)
QUALIFY place <= 10
"""

VIEWER_RECOMMENDATIONS = f"WITH {NEIGHBOURS_CTE}, {_RECOMMENDATIONS_SQL}"

HOLDOUT_NEIGHBOUR_HITS = f"""
WITH {_HOLDOUT_CTE},
lists AS (WITH matrix AS (FROM marked WHERE NOT tested), {MATRIX_NEIGHBOURS_CTE}, {_RECOMMENDATIONS_SQL})
SELECT user_id, count(place)::INT AS hits, min(place) AS first_hit
FROM marked LEFT JOIN lists USING (user_id, movie_id)
WHERE tested
GROUP BY 1
"""

ITEM_BASED_CROSS_VALIDATION = f"""
WITH {CURRENT_RATINGS_CTE},
folded AS MATERIALIZED (SELECT *, {FOLD_EXPR} AS fold FROM current),
train AS (
    SELECT f.fold, user_id, movie_id, rating
    FROM folded JOIN range(1, 6) f(fold) ON f.fold <> folded.fold
),
neighbours AS (
    SELECT a.fold, a.movie_id, b.movie_id AS similar_id, {COSINE_EXPR} AS score
    FROM train a JOIN train b
      ON a.fold = b.fold AND a.user_id = b.user_id AND a.movie_id <> b.movie_id
    GROUP BY 1, 2, 3
    HAVING score > 0.97 AND count(*) > 50
),
predictions AS (
    SELECT t.line_no, sum(score * r.rating) / sum(score) AS predicted
    FROM folded t
    JOIN train r ON r.fold = t.fold AND r.user_id = t.user_id
    JOIN neighbours n ON n.fold = t.fold AND n.movie_id = t.movie_id AND n.similar_id = r.movie_id
    GROUP BY 1
)
SELECT fold::INT AS fold, count(*) AS test_rows, count(predicted) AS covered_rows,
       sqrt(avg((coalesce(predicted, mean) - rating) ** 2)) AS rmse
FROM folded
JOIN (SELECT fold, avg(rating) AS mean FROM train GROUP BY 1) USING (fold)
LEFT JOIN predictions USING (line_no)
GROUP BY 1
"""

HOLDOUT_POPULARITY_HITS = f"""
WITH {_HOLDOUT_CTE},
chart AS (
    SELECT movie_id, row_number() OVER (ORDER BY count(*) DESC, movie_id) AS rank
    FROM marked WHERE NOT tested GROUP BY 1
),
lists AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS place
    FROM (SELECT DISTINCT user_id, given FROM marked WHERE tested)
    JOIN chart ON rank <= given
    ANTI JOIN (FROM marked WHERE NOT tested) USING (user_id, movie_id)
    QUALIFY place <= 10
)
SELECT user_id, count(place)::INT AS hits, min(place)::INT AS first_hit
FROM marked LEFT JOIN lists USING (user_id, movie_id)
WHERE tested
GROUP BY 1
"""
