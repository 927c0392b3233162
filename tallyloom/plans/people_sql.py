"""DuckDB reference queries for the jobs in `people`."""

PEOPLE_PREVIEW = """
SELECT row_number() OVER (
    ORDER BY person_id, person_name NULLS FIRST, age NULLS FIRST, friends NULLS FIRST
)::INT AS place, person_id, person_name, age, friends
FROM people
QUALIFY place <= 20
"""

FRIENDS_ABOVE_AGE_MEAN = """
SELECT person_id, person_name, age, friends, avg(friends) OVER (PARTITION BY age) AS age_mean
FROM people
WHERE age IS NOT NULL AND friends IS NOT NULL
QUALIFY friends > age_mean
"""

FRIENDS_AGE_REGRESSION = """
SELECT count(*) AS n,
       CASE WHEN count(DISTINCT age) > 1 THEN regr_slope(friends, age) END AS slope,
       CASE WHEN count(DISTINCT age) > 1 THEN regr_intercept(friends, age) END AS intercept,
       CASE WHEN count(DISTINCT age) > 1 AND count(DISTINCT friends) > 1
            THEN regr_r2(friends, age) END AS r_squared
FROM people
WHERE age IS NOT NULL AND friends IS NOT NULL
"""
