"""Common preprocessing steps for ratings jobs."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.ranking import latest_by_key
from tallyloom.operators.skew import find_hot_keys
from tallyloom.session import get_task_count_for_rows
from tallyloom.sources.scratch import checkpoint
from tallyloom.sources.tables import read_table

MIN_RATING = 1
MAX_RATING = 5
RATING_IN_RANGE = f"rating BETWEEN {MIN_RATING} AND {MAX_RATING}"
HAS_IDS = "user_id IS NOT NULL AND movie_id IS NOT NULL"


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Return the latest valid rating per user and movie, by rated_at and then line_no."""
    valid_ratings = ratings.filter(f"{HAS_IDS} AND {RATING_IN_RANGE}")
    return latest_by_key(
        valid_ratings, ["user_id", "movie_id"], ["rated_at", "line_no"]
    )


def _repartition_by_user(ratings: DataFrame) -> DataFrame:
    num_rows = ratings.count()
    if find_hot_keys(ratings, "user_id", num_rows):
        return ratings
    return ratings.repartition(
        get_task_count_for_rows(ratings.sparkSession, num_rows), "user_id"
    )


def rating_matrix(
    spark: SparkSession, data_dir: str, *extra_cols: str, by_user: bool = False
) -> DataFrame:
    """Load and checkpoint the current ratings as user_id, movie_id, rating and `extra_cols`.

    With `by_user`, the single shuffle partitions by user_id alone, unless any user is a hot key.
    """
    ratings = read_table(spark, data_dir, "ratings")
    latest_ratings = current_ratings(
        _repartition_by_user(ratings) if by_user else ratings
    )
    return checkpoint(
        latest_ratings.select("user_id", "movie_id", "rating", *extra_cols)
    )


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode `movies` into one row per set genre flag, with the flag's index as genre_id."""
    return (
        movies.selectExpr("*", "posexplode(genre_flags) AS (position, flag)")
        .filter("flag = 1")
        .selectExpr(
            "* EXCEPT (genre_flags, position, flag)", "bigint(position) AS genre_id"
        )
    )
