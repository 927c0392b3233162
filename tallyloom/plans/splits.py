"""Train/test splits for evaluating recommenders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_extract, substring_index

from tallyloom.operators.ordinals import row_number_by_key
from tallyloom.operators.ratings import HAS_IDS
from tallyloom.operators.skew import apply_by_key, find_hot_keys
from tallyloom.operators.splits import (
    split_label,
    with_folds,
    within_row_limit,
    write_splits,
)
from tallyloom.session import get_task_count_for_rows
from tallyloom.sources.lines import read_numbered_lines
from tallyloom.sources.outputs import resolve_output_dir
from tallyloom.sources.ratings import read_ratings, with_rating_fields
from tallyloom.sources.scratch import checkpoint, materialize, save_with_metrics
from tallyloom.sources.tables import read_table


def _load_ratings(
    spark: SparkSession, data_dir: str | None, ratings_path: str | None
) -> DataFrame:
    """Load ratings from a data directory, or from raw files with the original text in `line`."""
    if (data_dir is None) == (ratings_path is None):
        raise ValueError("give either data_dir or ratings_path")
    if data_dir is not None:
        return read_table(spark, data_dir, "ratings")
    return materialize(
        with_rating_fields(read_numbered_lines(spark, ratings_path).drop("file_no"))
    )


def _with_user_position(ratings: DataFrame) -> DataFrame:
    return row_number_by_key(ratings, "user_id", "line_no", "user_position")


def kfold_split(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    folds: int = 5,
    ratings_path: str | None = None,
) -> DataFrame:
    """Split the ratings into contiguous folds and write `fold<i>.test` and `fold<i>.base`.

    Reads ratings from a data directory or from raw files. Raw lines are written unchanged.
    """
    ratings = with_folds(_load_ratings(spark, data_dir, ratings_path), folds)
    test_filters = {
        f"fold{fold}": expr(f"fold = {fold}") for fold in range(1, folds + 1)
    }
    write_splits(ratings, test_filters, resolve_output_dir(spark, output_dir))
    return ratings


def holdout_split(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    held_out: int = 10,
    ratings_path: str | None = None,
) -> DataFrame:
    """Write two holdout splits with disjoint test sets.

    Split `a` holds out each user's first `held_out` ratings, and `b` the next `held_out`.
    Reads ratings from a data directory or from raw files. Raw lines are written unchanged.
    """
    position = col("user_position")
    labels = {
        "split_a": split_label(position.between(1, held_out)),
        "split_b": split_label(position.between(held_out + 1, 2 * held_out)),
    }
    numbered = _with_user_position(_load_ratings(spark, data_dir, ratings_path))
    ratings = checkpoint(numbered).withColumns(labels)
    test_filters = {"a": expr("split_a = 'test'"), "b": expr("split_b = 'test'")}
    write_splits(ratings, test_filters, resolve_output_dir(spark, output_dir))
    return ratings


def holdout_split_capped(
    spark: SparkSession,
    data_dir: str | None = None,
    output_dir: str | None = None,
    name: str = "holdout",
    start: int = 1,
    stop: int = 10,
    max_test: int | None = None,
    ratings_path: str | None = None,
) -> DataFrame:
    """Hold out each user's ratings `start` to `stop`, up to `max_test` total rows in file order.

    The limit defaults to 10% of the rows; 0 or less disables it. Writes `<name>.test` and
    `<name>.base`. Reads ratings from a data directory or from raw files. Raw lines are written
    unchanged.
    """
    numbered, row_count, _ = save_with_metrics(
        _with_user_position(_load_ratings(spark, data_dir, ratings_path))
    )
    test_limit = row_count // 10 if max_test is None else max_test
    is_test = within_row_limit(
        numbered, col("user_position").between(start, stop), test_limit
    )
    ratings = numbered.withColumn("split", split_label(is_test)).drop("user_position")
    write_splits(
        ratings, {name: expr("split = 'test'")}, resolve_output_dir(spark, output_dir)
    )
    return ratings


def fold_summary(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Report each fold's train/test sizes, mean ratings and cold-start test row counts."""
    ratings = with_folds(read_table(spark, data_dir, "ratings"), folds)

    def count_cold_start_rows(key: str, name: str) -> DataFrame:
        # An ID is missing from the training set exactly when all its rows are in the test fold.
        return (
            ratings.dropna(subset=[key])
            .groupBy(key)
            .agg(
                expr("min(fold) AS fold"),
                expr("max(fold) AS last"),
                expr("count(*) AS n"),
            )
            .filter("fold = last")
            .groupBy("fold")
            .agg(expr(f"sum(n) AS {name}"))
        )

    fold_totals = ratings.groupBy("fold").agg(
        expr("count(*) AS test_rows"),
        expr("count(rating) AS rated"),
        expr("coalesce(sum(rating), 0) AS stars"),
    )
    return (
        fold_totals.join(count_cold_start_rows("user_id", "cold_users"), "fold", "left")
        .join(count_cold_start_rows("movie_id", "cold_movies"), "fold", "left")
        .selectExpr(
            "fold",
            "test_rows",
            "sum(test_rows) OVER () - test_rows AS train_rows",
            "coalesce(cold_users, 0) AS cold_user_rows",
            "coalesce(cold_movies, 0) AS cold_movie_rows",
            "try_divide(stars, rated) AS test_mean",
            "try_divide(sum(stars) OVER () - stars, sum(rated) OVER () - rated) AS train_mean",
        )
        .orderBy("fold")
    )


def split_files_audit(spark: SparkSession, splits_dir: str) -> DataFrame:
    """Read split files and count the test, training and leaked rows in each split.

    A test row has leaked if its training set contains a rating by the same user for the same movie,
    as happens when duplicate rows end up in both sets.
    """
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    split_dir_pattern = r"^([^/]+)\.(test|base)/"
    split_rows = read_ratings(spark, f"{splits_dir}/*.{{test,base}}").select(
        expr("coalesce(user_id, 0) AS user_id"),
        expr(f"if({HAS_IDS}, movie_id, NULL) AS movie_id"),
        regexp_extract(path_suffix, split_dir_pattern, 1).alias("name"),
        (regexp_extract(path_suffix, split_dir_pattern, 2) == "test").alias("is_test"),
    )

    def count_train_test_rows(ratings: DataFrame) -> DataFrame:
        return ratings.groupBy("name", "user_id", "movie_id").agg(
            expr("count_if(is_test) AS tested"),
            expr("count_if(NOT is_test) AS trained"),
        )

    # There are nearly as many groups as rows, so the task count must scale with the row count.
    row_count = split_rows.count()
    return (
        apply_by_key(
            split_rows,
            "user_id",
            find_hot_keys(split_rows, "user_id", row_count),
            count_train_test_rows,
            get_task_count_for_rows(spark, row_count),
        )
        .groupBy("name")
        .agg(
            expr("sum(tested) AS test_rows"),
            expr("sum(trained) AS train_rows"),
            expr(
                "sum(if(trained > 0 AND movie_id IS NOT NULL, tested, 0)) AS leaked_rows"
            ),
        )
    )
