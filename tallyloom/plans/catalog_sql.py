"""DuckDB reference queries for the jobs in `catalog`."""

from tallyloom.plans.common_sql import FEED_TITLES_CTE

MOVIE_TITLES_ASCII = (
    f"WITH {FEED_TITLES_CTE} SELECT movie_id, title, versions FROM titles"
)
