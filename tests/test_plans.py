"""Test the physical plan properties that jobs rely on for large inputs."""

import re

from pyspark.sql.functions import expr

from tallyloom.operators import skew
from tallyloom.operators.ranking import top_k, top_k_per_group
from tallyloom.operators.similarity import scores_against_movie, ratings_as_cells
from tallyloom.operators.skew import broadcast_or_salted_join, apply_by_key
from tallyloom.operators.splits import with_folds
from tallyloom.plans import paths, ratings
from tallyloom.sources.tables import read_table
from tallyloom.stores.versioned import VersionedTable
from tests.comparison import sample_dir


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffles(df) -> int:
    return len(re.findall(r"\bExchange ", get_executed_plan(df)))


def test_scan_uses_column_pruning_and_predicate_pushdown(spark):
    plan = get_executed_plan(
        ratings.approx_movie_audience(spark, sample_dir("sf0.001"))
    )
    assert "ReadSchema: struct<user_id:bigint,movie_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id)]" in plan


def test_top_k_applies_limit_before_shuffle(spark):
    df = spark.range(1000).selectExpr("id % 3 AS team", "-id AS points")
    assert "TakeOrderedAndProject" in get_executed_plan(top_k(df, ["points"], 5))
    per_team_plan = get_executed_plan(top_k_per_group(df, "team", ["points"], 5))
    assert re.search(r"Exchange .*\n.*WindowGroupLimit .* Partial", per_team_plan)


def test_lookup_is_broadcast_only_within_threshold(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_VALUES", 100)
    df = spark.range(1000)
    assert "BroadcastHashJoin" in get_executed_plan(
        broadcast_or_salted_join(df, spark.range(100), "id")
    )
    assert "Broadcast" not in get_executed_plan(
        broadcast_or_salted_join(df, spark.range(101), "id")
    )


def test_exploded_rows_of_non_skewed_keys_are_not_shuffled(spark):
    def explode_and_count(df):
        exploded_df = df.withColumn("copy", expr("explode(sequence(1, 10))"))
        return exploded_df.groupBy("key", "copy").count()

    assert (
        count_shuffles(
            apply_by_key(
                spark.range(100).selectExpr("id % 7 AS key"),
                "key",
                [],
                explode_and_count,
            )
        )
        == 1
    )


def test_fold_assignment_does_not_shuffle_ratings(spark):
    assert (
        count_shuffles(
            with_folds(read_table(spark, sample_dir("sf0.001"), "ratings"), 5)
        )
        == 0
    )


def test_single_movie_scores_shuffle_only_partial_sums(spark):
    ratings_df = read_table(spark, sample_dir("sf0.001"), "ratings")
    assert count_shuffles(scores_against_movie(ratings_as_cells(ratings_df), 50)) == 1


def test_degrees_of_separation_does_not_rescan_input(spark, text_file):
    result = paths.degrees_of_separation(
        spark, text_file("graph", ["1 2", "2 3"]), 1, 3
    )
    assert "FileScan" not in get_executed_plan(result)


def create_skewed_table(spark, table_dir, num_rows) -> VersionedTable:
    """Create a versioned table with two commits in which user 0 has a third of the rows."""
    table = VersionedTable(
        spark, str(table_dir), "user bigint, item bigint", ["user", "item"]
    )
    df = spark.range(num_rows).selectExpr("if(id % 3 = 0, 0, id) AS user", "id AS item")
    table.commit(df, "first")
    table.commit(df.filter("item < 100"), "second")
    return table


def test_keyed_read_pushes_down_key_range_without_shuffling_stored_rows(
    spark, tmp_path
):
    plan = get_executed_plan(
        create_skewed_table(spark, tmp_path, 1000).read(
            only=spark.range(4, 6).toDF("user")
        )
    )
    assert "GreaterThanOrEqual(user,4), LessThanOrEqual(user,5)" in plan
    assert not re.search(r"\bExchange ", plan.split("BroadcastHashJoin", 1)[1])
