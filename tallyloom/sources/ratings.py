"""Readers and parsers for ratings in tab-delimited, whitespace-delimited and `::` feed formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    lit,
    size,
    trim,
    when,
)

from tallyloom.functions.fields import (
    DECIMAL,
    ID,
    UNIX_SECONDS,
    split_on_double_colon,
    matches_pattern,
    parse_long,
    split_on_whitespace,
)
from tallyloom.sources.lines import (
    ParseResult,
    ensure_min_partitions,
    split_valid_invalid,
)
from tallyloom.sources.tables import read_table

FILE_SCHEMA = "user_id bigint, movie_id bigint, rating int, rated_at bigint"
# Use an explicit null marker so the files also work with readers that split on runs of whitespace.
FILE_OPTIONS = {"sep": "\t", "nullValue": "\\N"}

FEED_LINE_PATTERN = rf"\A{ID}::{ID}::{DECIMAL}(?:::|\z)"


def read_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read tab-delimited user_id, movie_id, rating and rated_at. Malformed fields become null."""
    return spark.read.csv(path, schema=FILE_SCHEMA, **FILE_OPTIONS)


def with_rating_fields(lines: DataFrame) -> DataFrame:
    """Add user_id, movie_id, rating and rated_at columns parsed from whitespace-delimited lines."""
    return lines.withColumn("fields", split_on_whitespace(col("line"))).selectExpr(
        *lines.columns,
        "try_cast(get(fields, 0) AS bigint) AS user_id",
        "try_cast(get(fields, 1) AS bigint) AS movie_id",
        "try_cast(get(fields, 2) AS int) AS rating",
        "try_cast(get(fields, 3) AS bigint) AS rated_at",
    )


def read_whitespace_delimited_ratings(spark: SparkSession, path: str) -> DataFrame:
    """Read user_id, movie_id, rating and rated_at from whitespace-delimited files."""
    return with_rating_fields(spark.read.text(path).selectExpr("value AS line")).drop(
        "line"
    )


def format_rating_line(*columns: str) -> Column:
    """Format the given columns as a tab-delimited `line` of a ratings file."""
    null_marker = lit(FILE_OPTIONS["nullValue"])
    fields = [coalesce(col(column).cast("string"), null_marker) for column in columns]
    return concat_ws(FILE_OPTIONS["sep"], *fields).alias("line")


def _feed_rejection_reason(line: Column) -> Column:
    fields = split_on_double_colon(line, 4)
    return (
        when(line.isNull() | (trim(line) == ""), "blank")
        .when(size(fields) < 3, "too_few_fields")
        .when(
            matches_pattern(fields[0], ID) & matches_pattern(fields[1], ID),
            "bad_rating",
        )
        .otherwise("bad_id")
    )


def parse_feed(lines: DataFrame) -> ParseResult:
    """Parse `user::movie::rating::time` lines into line_no, user_id, movie_id, rating, rated_at.

    A missing or malformed time is null and later fields are ignored. Ratings are not checked
    against a scale. A rejected line carries its first fault in `status`.
    """
    line = col("line")
    valid_df, rejected_df = split_valid_invalid(lines, line.rlike(FEED_LINE_PATTERN))
    parsed_df = valid_df.select(
        "line_no", split_on_double_colon(line, 5).alias("fields")
    ).select(
        "line_no",
        expr("try_cast(get(fields, 0) AS bigint) AS user_id"),
        expr("try_cast(get(fields, 1) AS bigint) AS movie_id"),
        expr("try_cast(get(fields, 2) AS double) AS rating"),
        parse_long(get("fields", 3), UNIX_SECONDS).alias("rated_at"),
    )
    return ParseResult(
        parsed_df, rejected_df.withColumn("status", _feed_rejection_reason(line))
    )


def read_feed_table(spark: SparkSession, data_dir: str) -> ParseResult:
    """Read and parse the `rating_lines` table in `data_dir`."""
    return parse_feed(
        ensure_min_partitions(read_table(spark, data_dir, "rating_lines"))
    )
