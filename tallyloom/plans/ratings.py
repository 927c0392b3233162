"""Aggregations, rankings and data quality checks for ratings."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    row_number,
    trunc,
)

from tallyloom.functions.dates import utc_day
from tallyloom.operators.ordinals import RangeIndex
from tallyloom.operators.ranking import (
    count_by_key,
    join_labels,
    top_k,
    top_k_per_group,
)
from tallyloom.operators.ratings import (
    HAS_IDS,
    MAX_RATING,
    MIN_RATING,
    RATING_IN_RANGE,
    current_ratings,
    explode_genres,
)
from tallyloom.operators.skew import (
    broadcast_or_salted_join,
    broadcast_or_salted_joins,
    apply_by_key,
    find_hot_keys,
)
from tallyloom.session import get_task_count_for_rows
from tallyloom.sources.outputs import resolve_output_dir, write_table, write_text
from tallyloom.sources.ratings import (
    format_rating_line,
    read_ratings,
    read_whitespace_delimited_ratings,
)
from tallyloom.sources.scratch import checkpoint, save_with_metrics
from tallyloom.sources.tables import read_table, read_titles

# Minimum number of ratings per user in a published dataset.
MIN_USER_RATINGS = 20
MAX_UNIX_SECONDS = 9_999_999_999


def rating_histogram(spark: SparkSession, ratings_path: str) -> DataFrame:
    """Count the rows per rating value in ratings files, in ascending order of rating."""
    sort_order = asc_nulls_last("rating")
    # The unpartitioned window runs after aggregation, on just one row per rating value.
    return (
        count_by_key(read_whitespace_delimited_ratings(spark, ratings_path), "rating")
        .withColumn("place", row_number().over(Window.orderBy(sort_order)))
        .withColumn("report_line", F.expr("concat(rating, ' ', n)"))
        .orderBy(sort_order)
    )


def popular_movies(spark: SparkSession, ratings_path: str, k: int = 10) -> DataFrame:
    """Return the `k` most-rated movies in ratings files, counting rows with any rating value."""
    movie_counts = count_by_key(read_ratings(spark, ratings_path), "movie_id")
    return top_k(movie_counts, [desc("n"), asc_nulls_last("movie_id")], k)


def top_rated_movies(
    spark: SparkSession, data_dir: str, min_ratings: int = 50, k: int = 10
) -> DataFrame:
    """Return the top `k` movies by mean rating among those with more than `min_ratings` ratings."""
    mean_ratings = (
        current_ratings(read_table(spark, data_dir, "ratings"))
        .groupBy("movie_id")
        .agg(F.expr("count(*) AS n"), F.expr("avg(rating) AS mean_rating"))
        .filter(col("n") > min_ratings)
    )
    top_movies = top_k(mean_ratings, [desc("mean_rating"), desc("n"), "movie_id"], k)
    with_titles = join_labels(top_movies, read_titles(spark, data_dir), "movie_id", k)
    return with_titles.select("place", "movie_id", "title", "n", "mean_rating")


def popular_movies_by_genre(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Return the `k` most-rated movies in each genre."""
    movie_counts = count_by_key(read_table(spark, data_dir, "ratings"), "movie_id")
    rated_movies = read_table(spark, data_dir, "movies").join(movie_counts, "movie_id")
    return (
        top_k_per_group(
            explode_genres(rated_movies), "genre_id", [desc("n"), "movie_id"], k
        )
        .join(read_table(spark, data_dir, "genres"), "genre_id")
        .select("genre_id", "place", "genre", "movie_id", "title", "n")
    )


def movie_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the histogram and mean of current ratings for every rated or catalogued movie."""
    rating_values = range(MIN_RATING, MAX_RATING + 1)
    count_exprs = {
        f"stars_{rating}": f"count_if(rating = {rating})" for rating in rating_values
    }
    count_exprs["n"] = "count(*)"
    profiles = (
        current_ratings(read_table(spark, data_dir, "ratings"))
        .groupBy("movie_id")
        .agg(
            F.expr("avg(rating) AS mean_rating"),
            *(F.expr(f"{expr} AS {name}") for name, expr in count_exprs.items()),
        )
    )
    catalog = read_titles(spark, data_dir).withColumn("listed", lit(True))
    return catalog.join(profiles, "movie_id", "full").selectExpr(
        "movie_id",
        "title",
        "listed IS NOT NULL AS in_catalog",
        *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        "mean_rating",
    )


def genre_ratings_by_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by genre, gender and ten-year age band, keeping null demographic groups."""
    latest_ratings = current_ratings(read_table(spark, data_dir, "ratings"))
    latest_ratings, row_count, _ = save_with_metrics(
        latest_ratings.select("user_id", "movie_id", "rating")
    )
    movie_genres = explode_genres(read_table(spark, data_dir, "movies")).select(
        "movie_id", "genre_id"
    )
    genre_ratings = broadcast_or_salted_join(
        latest_ratings, movie_genres, "movie_id"
    ).drop("movie_id")
    viewers = read_table(spark, data_dir, "viewers").selectExpr(
        "user_id", "gender", "try_subtract(age, pmod(age, 10)) AS age_band"
    )

    def aggregate_by_user_genre(ratings: DataFrame) -> DataFrame:
        agg_exprs = [F.expr("count(*) AS given"), F.expr("sum(rating) AS stars")]
        return (
            ratings.groupBy("user_id", "genre_id")
            .agg(*agg_exprs)
            .join(viewers, "user_id", "left")
        )

    # There are nearly as many groups as ratings, so the task count must scale with the row count.
    hot_keys = find_hot_keys(latest_ratings, "user_id", row_count)
    return (
        apply_by_key(
            genre_ratings,
            "user_id",
            hot_keys,
            aggregate_by_user_genre,
            get_task_count_for_rows(spark, row_count),
        )
        .groupBy("genre_id", "gender", "age_band")
        .agg(
            F.expr("sum(given) AS n"),
            F.expr("count(*) AS n_users"),
            F.expr("sum(stars) / sum(given) AS mean_rating"),
        )
        .join(read_table(spark, data_dir, "genres"), "genre_id")
        .select(
            "genre_id", "gender", "age_band", "genre", "n", "n_users", "mean_rating"
        )
    )


def monthly_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating volume, active users and new users per UTC calendar month."""
    user_months = (
        read_table(spark, data_dir, "ratings")
        .filter(col("rated_at").between(0, MAX_UNIX_SECONDS))
        .groupBy(
            "user_id", trunc(utc_day(col("rated_at")), "month").alias("month_start")
        )
        .agg(
            F.expr("count(*) AS given"),
            F.expr("count(rating) AS rated"),
            F.expr("sum(rating) AS stars"),
        )
    )
    # Ten-digit Unix timestamps span under 4,000 months, which bounds the size of both windows.
    first_month = F.min("month_start").over(Window.partitionBy("user_id"))
    return (
        user_months.withColumn("first_month", first_month)
        .groupBy("month_start")
        .agg(
            F.expr("sum(given) AS n"),
            F.expr("try_divide(sum(stars), sum(rated)) AS mean_rating"),
            F.expr("count(user_id) AS active_users"),
            F.expr(
                "count(user_id) FILTER (WHERE month_start = first_month) AS new_users"
            ),
        )
        .withColumn("running_n", F.sum("n").over(Window.orderBy("month_start")))
    )


def approx_movie_audience(
    spark: SparkSession, data_dir: str, precision: int = 13
) -> DataFrame:
    """Estimate each movie's number of distinct raters with a HyperLogLog sketch.

    A sketch has at most 2^`precision` registers and stays sparse at low cardinality. The default
    gives a standard error of about 1.2%.
    """
    estimate = hll_sketch_estimate(hll_sketch_agg("user_id", precision))
    return (
        read_table(spark, data_dir, "ratings")
        .filter(HAS_IDS)
        .groupBy("movie_id")
        .agg(F.expr("count(*) AS n"), estimate.alias("estimate"))
        .selectExpr("movie_id", "n", "least(estimate, n) AS users_estimate")
    )


def ratings_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count a dataset's users, movies and ratings, and the violations of each data quality rule."""
    ratings = read_table(spark, data_dir, "ratings")
    has_null = " OR ".join(f"{column} IS NULL" for column in ratings.columns)

    def count_and_flag_known_ids(key: str, dimension_table: str) -> DataFrame:
        known_ids = read_table(spark, data_dir, dimension_table).selectExpr(
            key, "true AS known"
        )
        return count_by_key(ratings.dropna(subset=[key]), key).join(
            known_ids, key, "left"
        )

    metric_dfs = [
        ratings.selectExpr(
            "count(*) AS n_rows",
            f"count_if({has_null}) AS incomplete_rows",
            f"count_if(NOT {RATING_IN_RANGE}) AS off_scale_rows",
        ),
        count_by_key(ratings.filter(HAS_IDS), "user_id", "movie_id").selectExpr(
            "sum(n - 1) AS repeated_rows"
        ),
        count_and_flag_known_ids("user_id", "viewers").selectExpr(
            "count(*) AS n_users",
            "sum(n) FILTER (WHERE known IS NULL) AS unknown_user_rows",
            f"count_if(n < {MIN_USER_RATINGS}) AS light_users",
        ),
        count_and_flag_known_ids("movie_id", "movies").selectExpr(
            "count(*) AS n_movies",
            "sum(n) FILTER (WHERE known IS NULL) AS unknown_movie_rows",
        ),
    ]
    report_columns = [
        "n_rows",
        "n_users",
        "n_movies",
        "incomplete_rows",
        "off_scale_rows",
        "repeated_rows",
        "unknown_user_rows",
        "unknown_movie_rows",
        "light_users",
    ]
    metrics = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), metric_dfs
    )
    return metrics.selectExpr(
        *(f"coalesce(max({name}), 0) AS {name}" for name in report_columns)
    )


def ratings_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_ratings: int = MIN_USER_RATINGS,
) -> DataFrame:
    """Publish the current ratings of eligible users, with user and movie IDs renumbered from 1.

    Eligible users have at least `min_ratings` ratings and complete demographics. Writes
    tab-separated `ratings`, the old-to-new ID mapping tables `user_map` and `movie_map`, and the
    `counts` table.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    latest_ratings = checkpoint(current_ratings(read_table(spark, data_dir, "ratings")))
    eligible_users = (
        count_by_key(latest_ratings, "user_id")
        .filter(col("n") >= min_ratings)
        .join(read_table(spark, data_dir, "viewers").dropna(), "user_id", "left_semi")
    )

    def write_id_map(ids: DataFrame, entity: str) -> tuple[DataFrame, int]:
        ids, id_count, _ = save_with_metrics(ids.select(f"{entity}_id").distinct())
        id_map = RangeIndex(ids, col(f"{entity}_id"), id_count).numbered(f"{entity}_no")
        return write_table(id_map, output_dir, f"{entity}_map"), id_count

    user_map, n_users = write_id_map(eligible_users, "user")
    eligible_ratings = broadcast_or_salted_join(
        latest_ratings, user_map, "user_id", "left_semi", n_users
    )
    movie_map, n_movies = write_id_map(eligible_ratings, "movie")
    id_maps = {"user_id": user_map, "movie_id": movie_map}
    remapped = broadcast_or_salted_joins(
        latest_ratings, id_maps, size=max(n_users, n_movies)
    )
    release = checkpoint(
        remapped.select("user_no", "movie_no", "rating", "rated_at", "line_no")
    )
    line = format_rating_line("user_no", "movie_no", "rating", "rated_at")
    write_text(release.orderBy("line_no").select(line), output_dir, "ratings")
    totals = release.selectExpr(
        f"{n_users}L AS users", f"{n_movies}L AS movies", "count(*) AS ratings"
    )
    write_table(totals, output_dir, "counts")
    return release
