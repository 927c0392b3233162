"""DuckDB reference queries for the jobs in `books`."""

from tallyloom.plans.common_sql import WORDS_CTE

BOOK_KEYWORDS = f"""
WITH {WORDS_CTE},
usage AS (
    SELECT book_id, word, count(*) AS n, count(*) OVER (PARTITION BY word) AS n_books
    FROM words GROUP BY 1, 2
),
weighted AS (
    SELECT *, n * ln((SELECT count(DISTINCT book_id) FROM words) / n_books) AS weight FROM usage
)
SELECT book_id,
       row_number() OVER (PARTITION BY book_id ORDER BY round(weight, 6) DESC, word)::INT AS place,
       word, n, n_books, weight
FROM weighted
QUALIFY place <= 10
"""
