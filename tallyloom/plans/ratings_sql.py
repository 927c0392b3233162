"""DuckDB reference queries for the jobs in `ratings`."""

from tallyloom.plans.common_sql import CURRENT_RATINGS_CTE

TOP_RATED_MOVIES = f"""
WITH {CURRENT_RATINGS_CTE},
means AS (SELECT movie_id, count(*) AS n, avg(rating) AS mean_rating FROM current GROUP BY 1)
SELECT row_number() OVER (ORDER BY mean_rating DESC, n DESC, movie_id)::INT AS place,
       movie_id, title, n, mean_rating
FROM means LEFT JOIN movies USING (movie_id)
WHERE n > 50
QUALIFY place <= 10
"""

POPULAR_MOVIES_BY_GENRE = """
SELECT genre_id, row_number() OVER (PARTITION BY genre_id ORDER BY n DESC, movie_id)::INT AS place,
       genre, movie_id, title, n
FROM (SELECT movie_id, count(*) AS n FROM ratings GROUP BY 1)
JOIN movies USING (movie_id)
JOIN genres ON genre_id >= 0 AND genre_flags[genre_id + 1] = 1
QUALIFY place <= 10
"""

MOVIE_RATING_PROFILE = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT coalesce(m.movie_id, c.movie_id) AS movie_id, title, m.movie_id IS NOT NULL AS in_catalog,
       count(*) FILTER (rating = 1) AS stars_1, count(*) FILTER (rating = 2) AS stars_2,
       count(*) FILTER (rating = 3) AS stars_3, count(*) FILTER (rating = 4) AS stars_4,
       count(*) FILTER (rating = 5) AS stars_5, count(rating) AS n, avg(rating) AS mean_rating
FROM movies m FULL JOIN current c ON m.movie_id = c.movie_id
GROUP BY 1, 2, 3
"""

GENRE_RATINGS_BY_DEMOGRAPHIC = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT genre_id, gender, (floor(age / 10) * 10)::INT AS age_band, genre, count(*) AS n,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM current
JOIN movies USING (movie_id)
JOIN genres ON genre_id >= 0 AND genre_flags[genre_id + 1] = 1
LEFT JOIN viewers USING (user_id)
GROUP BY ALL
"""

MONTHLY_RATING_TREND = """
WITH dated AS (
    SELECT *, date_trunc('month', DATE '1970-01-01' + (rated_at // 86400)::INT)::DATE AS month_start
    FROM ratings WHERE rated_at BETWEEN 0 AND 9999999999
)
SELECT month_start, count(*) AS n, avg(rating) AS mean_rating,
       count(DISTINCT user_id) AS active_users,
       count(DISTINCT user_id) FILTER (month_start = first_month) AS new_users,
       (sum(count(*)) OVER (ORDER BY month_start))::BIGINT AS running_n
FROM (SELECT *, min(month_start) OVER (PARTITION BY user_id) AS first_month FROM dated)
GROUP BY 1
"""

RATINGS_AUDIT = """
SELECT count(*) AS n_rows, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR rated_at IS NULL)
           AS incomplete_rows,
       count(*) FILTER (rating NOT BETWEEN 1 AND 5) AS off_scale_rows,
       (SELECT count(*) - count(DISTINCT (user_id, movie_id)) FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL) AS repeated_rows,
       count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM viewers)) AS unknown_user_rows,
       count(movie_id) FILTER (movie_id NOT IN (SELECT movie_id FROM movies)) AS unknown_movie_rows,
       (SELECT count(user_id) FROM (SELECT user_id FROM ratings GROUP BY 1 HAVING count(*) < 20))
           AS light_users
FROM ratings
"""

RATINGS_RELEASE = f"""
WITH {CURRENT_RATINGS_CTE}
SELECT dense_rank() OVER (ORDER BY user_id) AS user_no,
       dense_rank() OVER (ORDER BY movie_id) AS movie_no, rating, rated_at, line_no
FROM current
WHERE user_id IN (SELECT user_id FROM current GROUP BY 1 HAVING count(*) >= 20)
  AND user_id IN (SELECT user_id FROM viewers WHERE COLUMNS(*) IS NOT NULL)
"""
