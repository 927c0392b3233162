"""DuckDB reference queries for the jobs in `similarity`."""

from tallyloom.plans.common_sql import (
    COSINE_EXPR,
    CURRENT_RATINGS_CTE,
    FEED_CTE,
    NEIGHBOURS_CTE,
)

SIMILARITY_EXPORT_RELOAD = f"""
WITH {FEED_CTE}
SELECT a.movie_id AS movie1, b.movie_id AS movie2, {COSINE_EXPR} AS score, count(*) AS num_pairs
FROM feed a JOIN feed b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2
"""

MOVIE_SIMILARITY_REFRESH = f"""
SELECT a.movie_id AS movie1, b.movie_id AS movie2, {COSINE_EXPR} AS score, count(*) AS num_pairs,
       count(*) FILTER (coalesce(greatest(a.rated_at, b.rated_at), 0) < 1696118400) AS old_pairs
FROM ratings a JOIN ratings b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
WHERE a.rating IS NOT NULL AND b.rating IS NOT NULL
GROUP BY 1, 2
HAVING num_pairs > 50
"""

SIMILAR_MOVIES_ALL = f"""
WITH {NEIGHBOURS_CTE}
SELECT n.movie_id, place, similar_id, title, score, strength
FROM neighbours n LEFT JOIN movies m ON m.movie_id = similar_id
WHERE place <= 10
"""

MOVIE_SIMILARITY_MEASURES = f"""
WITH {CURRENT_RATINGS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM current)
SELECT a.movie_id AS movie1, b.movie_id AS movie2, count(*) AS strength, {COSINE_EXPR} AS cosine,
       CASE WHEN min(a.rating) = max(a.rating) OR min(b.rating) = max(b.rating) THEN NULL
            WHEN abs(corr(a.rating, b.rating)) < 1e-9 THEN 0
            ELSE corr(a.rating, b.rating) END AS pearson,
       count(*) / (min(a.audience) + min(b.audience) - count(*)) AS jaccard
FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.movie_id < b.movie_id
GROUP BY 1, 2
HAVING strength > 50
"""

MOVIES_LIKED_TOGETHER = f"""
WITH {CURRENT_RATINGS_CTE},
likes AS (
    SELECT *, count(*) OVER (PARTITION BY movie_id) AS audience FROM current WHERE rating >= 4
)
SELECT a.movie_id, b.movie_id AS also_id, count(*) AS fans, fans / min(a.audience) AS confidence,
       confidence / (min(b.audience) / (SELECT count(DISTINCT user_id) FROM likes)) AS lift
FROM likes a JOIN likes b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id
GROUP BY 1, 2
HAVING fans > 50
"""

SIMILAR_VIEWERS = f"""
WITH {CURRENT_RATINGS_CTE},
scores AS (
    SELECT a.user_id AS query_user, b.user_id, {COSINE_EXPR} AS score, count(*) AS strength
    FROM current a JOIN current b ON a.movie_id = b.movie_id AND a.user_id <> b.user_id
    WHERE a.user_id = (SELECT user_id FROM current GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    GROUP BY 1, 2
)
SELECT row_number() OVER (ORDER BY round(score, 9) DESC, strength DESC, user_id)::INT AS place, *
FROM scores
WHERE strength >= 10
QUALIFY place <= 10
"""

MOVIE_CLUSTERS = f"""
WITH RECURSIVE {NEIGHBOURS_CTE},
best AS MATERIALIZED (SELECT movie_id, similar_id AS best_id FROM neighbours WHERE place = 1),
ties AS (SELECT movie_id AS a, best_id AS b FROM best UNION SELECT best_id, movie_id FROM best),
family(movie_id, member) AS (
    SELECT movie_id, movie_id FROM best
    UNION
    SELECT movie_id, b FROM family JOIN ties ON member = a
)
SELECT movie_id, best_id, min(member) AS cluster_id, count(*) AS cluster_size
FROM best JOIN family USING (movie_id)
GROUP BY 1, 2
"""
