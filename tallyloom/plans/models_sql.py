"""DuckDB reference queries for the jobs in `models` that produce exact results."""

from tallyloom.plans.common_sql import CURRENT_RATINGS_CTE

RATING_BIAS_MODEL = f"""
WITH RECURSIVE {CURRENT_RATINGS_CTE},
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER () AS excess FROM current),
sides AS MATERIALIZED (
    SELECT 'user' AS given_kind, user_id AS given_id, 'movie' AS kind, movie_id AS id, excess
    FROM centred
    UNION ALL
    SELECT 'movie', movie_id, 'user', user_id, excess FROM centred
),
fits(turn, kind, entity_id, n, shift) AS (
    SELECT DISTINCT 0, 'user', user_id, 0::BIGINT, 0::DOUBLE FROM current
    UNION ALL
    SELECT turn + 1, sides.kind, id, count(*), sum(excess - shift) / (count(*) + 10)
    FROM fits JOIN sides ON fits.kind = given_kind AND entity_id = given_id
    WHERE turn < 20
    GROUP BY 1, 2, 3
)
SELECT kind, entity_id, n, (SELECT avg(rating) FROM current) + shift AS expected_rating
FROM fits
WHERE turn >= 19
"""
