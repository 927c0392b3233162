"""Friend count statistics for members of a social network."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, expr, percentile_approx, row_number

from tallyloom.functions.numeric import rounded_mean, truncated_mean
from tallyloom.operators.ranking import top_k
from tallyloom.operators.skew import broadcast_or_salted_join
from tallyloom.sources.lines import read_lines
from tallyloom.sources.outputs import resolve_output_dir, write_table
from tallyloom.sources.people import parse_people, read_people
from tallyloom.sources.tables import read_table

TEENAGERS = "SELECT person_id, person_name, age, friends FROM people WHERE age BETWEEN 13 AND 19"


def _read_people_with_age_and_friends(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "people").dropna(subset=["age", "friends"])


def friends_by_age_truncated(
    spark: SparkSession, people_path: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the mean friend count per age, truncated to an integer, from headerless files.

    Lines without an integer age and friend count are written to `rejected_lines`.
    """
    people = parse_people(read_lines(spark, people_path), require_id=False)
    write_table(
        people.rejected, resolve_output_dir(spark, output_dir), "rejected_lines"
    )
    return people.rows.groupBy("age").agg(
        expr("count(*) AS n"), truncated_mean(col("friends")).alias("friends_avg")
    )


def friends_by_age_rounded(spark: SparkSession, people_path: str) -> DataFrame:
    """Compute mean friend counts to two decimals, sorted by age, from files with a header."""
    # Casts are needed because schema inference treats an all-null column as a string.
    people = read_people(spark, people_path).selectExpr("int(age) AS age", "friends")
    means = people.groupBy("age").agg(
        expr("avg(age) AS age_avg"),
        rounded_mean(col("friends"), 2).alias("friends_avg"),
    )
    # The unpartitioned window runs on the aggregated result, which has only one row per age.
    return means.withColumn("place", row_number().over(Window.orderBy("age"))).orderBy(
        "age"
    )


def query_people(
    spark: SparkSession,
    people_path: str,
    sql: str = TEENAGERS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a SQL query on headerless member files. The default query selects ages 13 to 19.

    Valid rows are registered as the temporary view `people`, with columns person_id, person_name,
    age and friends. Malformed lines are written to `rejected_lines`.
    """
    people = parse_people(read_lines(spark, people_path))
    write_table(
        people.rejected, resolve_output_dir(spark, output_dir), "rejected_lines"
    )
    people.rows.createOrReplaceTempView("people")
    return spark.sql(sql)


def people_preview(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the first `k` members, sorted by all columns for a deterministic result."""
    people = read_table(spark, data_dir, "people")
    return top_k(people, people.columns, k)


def friends_above_age_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the members who have more friends than the mean for their age."""
    people = _read_people_with_age_and_friends(spark, data_dir)
    means = people.groupBy("age").agg(expr("sum(friends) / count(*) AS age_mean"))
    above_mean = broadcast_or_salted_join(people, means, "age").filter(
        "friends > age_mean"
    )
    return above_mean.select(*people.columns, "age_mean")


def approx_friends_quantiles(
    spark: SparkSession, data_dir: str, accuracy: int = 1000
) -> DataFrame:
    """Estimate the p50, p90 and p99 friend counts for each age.

    The rank error for a group of n values is at most n / `accuracy`.
    """
    quantiles = percentile_approx("friends", [0.5, 0.9, 0.99], accuracy)
    return (
        _read_people_with_age_and_friends(spark, data_dir)
        .groupBy("age")
        .agg(expr("count(*) AS n"), quantiles.alias("q"))
        .selectExpr("age", "n", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def friends_age_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of friend count on age. Undefined statistics are null."""
    has_age_variance = "min(age) < max(age)"
    return _read_people_with_age_and_friends(spark, data_dir).selectExpr(
        "count(*) AS n",
        f"if({has_age_variance}, regr_slope(friends, age), NULL) AS slope",
        f"if({has_age_variance}, regr_intercept(friends, age), NULL) AS intercept",
        f"if({has_age_variance} AND min(friends) < max(friends), regr_r2(friends, age), NULL) r_squared",
    )
