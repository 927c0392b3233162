"""Readers for the adjacency lists and hero names of the co-appearance graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, isnull, when

from tallyloom.functions.fields import tail, split_on_whitespace
from tallyloom.sources.lines import (
    ParseResult,
    ensure_min_partitions,
    read_lines,
    split_valid_invalid,
)
from tallyloom.sources.scratch import checkpoint
from tallyloom.sources.tables import SCHEMAS, read_table

# One or more IDs separated by spaces or tabs. Possessive quantifiers let the JVM match a line of
# any length without recursion.
ADJACENCY_LINE_PATTERN = r"\A[ \t]*+(?:[0-9]{1,18}+(?:[ \t]++|\z))++\z"
NAME_OPTIONS = {"sep": " ", "escape": '"', "nullValue": "\\N"}


def _parse_ids() -> Column:
    return split_on_whitespace(col("line")).try_cast("array<bigint>")


def _select_hero_and_neighbours(lines: DataFrame) -> DataFrame:
    return lines.select(
        get("ids", 0).alias("hero_id"), tail(col("ids")).alias("neighbours")
    )


def parse_adjacency(lines: DataFrame) -> ParseResult:
    """Parse `id neighbour neighbour ...` lines into hero_id and neighbours, one row per line."""
    valid_df, rejected_df = split_valid_invalid(
        lines, col("line").rlike(ADJACENCY_LINE_PATTERN)
    )
    return ParseResult(
        _select_hero_and_neighbours(valid_df.select(_parse_ids().alias("ids"))),
        rejected_df,
    )


def read_adjacency(spark: SparkSession, path: str) -> ParseResult:
    """Read and parse adjacency text files."""
    return parse_adjacency(read_lines(spark, path))


def read_adjacency_checkpointed(spark: SparkSession, path: str) -> ParseResult:
    """Read, parse and checkpoint adjacency files, for jobs that reuse valid or rejected rows."""
    ids = when(col("line").rlike(ADJACENCY_LINE_PATTERN), _parse_ids())
    lines = read_lines(spark, path).withColumn("ids", ids)
    lines = checkpoint(
        lines.selectExpr("ids", "if(ids IS NULL, struct(line_no, line), NULL) raw")
    )
    valid_df, rejected_df = split_valid_invalid(lines, isnull("raw"))
    return ParseResult(
        _select_hero_and_neighbours(valid_df), rejected_df.select("raw.*")
    )


def read_adjacency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the `hero_graph` table in `data_dir`, returning only the valid rows."""
    return parse_adjacency(
        ensure_min_partitions(read_table(spark, data_dir, "hero_graph"))
    ).rows


def read_hero_names(spark: SparkSession, path: str) -> DataFrame:
    """Read `id "name"` lines into hero_id and hero_name."""
    return spark.read.csv(path, schema=SCHEMAS["hero_names"], **NAME_OPTIONS)
