"""Deterministic train/test splits based on file order."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, when

from tallyloom.operators.ordinals import RangeIndex
from tallyloom.operators.ranking import top_k_per_group
from tallyloom.operators.skew import broadcast_or_salted_join
from tallyloom.session import run_concurrently
from tallyloom.sources.outputs import replacing
from tallyloom.sources.ratings import format_rating_line
from tallyloom.sources.scratch import checkpoint


class Split(NamedTuple):
    """Disjoint train and test sets of ratings."""

    train: DataFrame
    test: DataFrame


def with_folds(df: DataFrame, num_folds: int) -> DataFrame:
    """Add a 1-based `fold` column: contiguous blocks by line_no whose sizes differ by at most one.

    Only the first line of each fold is looked up, so the table itself is not shuffled.
    """
    if num_folds < 2:
        raise ValueError("cross-validation needs at least two folds")
    index = RangeIndex(df.select("line_no"), col("line_no"))
    fold_offsets = [
        (fold * index.size + num_folds - 1) // num_folds for fold in range(1, num_folds)
    ]
    boundaries = index.values_at(
        [offset + 1 for offset in fold_offsets if offset < index.size]
    )
    boundary_indicators = [f"CAST(line_no >= {line} AS int)" for line in boundaries]
    return df.withColumn("fold", expr(" + ".join(["1", *boundary_indicators])))


def split_label(is_test: Column) -> Column:
    """Return 'test' where `is_test` is true and 'train' where it is false or null."""
    return when(is_test, "test").otherwise("train")


def within_row_limit(df: DataFrame, is_candidate: Column, limit: int) -> Column:
    """Return a predicate for the first `limit` candidates by line_no, or all if `limit` <= 0."""
    if limit <= 0:
        return is_candidate
    index = RangeIndex(df.filter(is_candidate).select("line_no"), col("line_no"))
    if index.size <= limit:
        return is_candidate
    (last_line,) = index.values_at([limit])
    return is_candidate & (col("line_no") <= last_line)


def hold_out_first(
    ratings: DataFrame, holdout_size: int = 10, min_ratings: int = 20
) -> Split:
    """Hold out each user's first `holdout_size` ratings, by line_no, as the test set.

    Users with fewer than `min_ratings` ratings stay entirely in the training set.
    """
    if not 0 < holdout_size < min_ratings:
        raise ValueError(
            "held_out must be at least 1 and leave each user a rating to train on"
        )
    lines = ratings.select("user_id", "line_no")
    last_test_lines = (
        top_k_per_group(lines, "user_id", ["line_no"], min_ratings)
        .groupBy("user_id")
        .agg(
            expr(f"max(line_no) FILTER (WHERE place <= {holdout_size}) AS last_test"),
            expr("count(*) AS n"),
        )
        .filter(f"n = {min_ratings}")
        .drop("n")
    )
    joined = checkpoint(
        broadcast_or_salted_join(ratings, last_test_lines, "user_id", "left")
    )
    is_test = expr("coalesce(line_no <= last_test, false)")
    return Split(
        joined.filter(~is_test).drop("last_test"),
        joined.filter(is_test).drop("last_test"),
    )


def write_splits(
    ratings: DataFrame, test_conditions: Mapping[str, Column], output_dir: str
) -> None:
    """Write the directories `<name>.test` and `<name>.base` for each named test condition.

    Each contains the `line` column if present, or else tab-separated user, movie, rating and
    timestamp, sorted by user and movie across its part files. The ratings are sorted once for all
    outputs. A rerun replaces the existing outputs only after writing all the new ones.
    """
    fields = "user_id", "movie_id", "rating", "rated_at"
    line = "line" if "line" in ratings.columns else format_rating_line(*fields)
    sorted_ratings = ratings.orderBy("user_id", "movie_id", "line_no")
    lines = checkpoint(
        sorted_ratings.select(line, array(*test_conditions.values()).alias("is_test"))
    )
    outputs = {
        f"{name}.{suffix}": lines.filter(predicate).select("line")
        for index, name in enumerate(test_conditions)
        for suffix, predicate in (
            ("test", f"is_test[{index}]"),
            ("base", f"NOT is_test[{index}]"),
        )
    }
    with replacing(ratings.sparkSession, output_dir, outputs) as staging_paths:
        writes = [
            partial(df.write.text, staging_paths[name]) for name, df in outputs.items()
        ]
        run_concurrently(ratings.sparkSession, writes)
