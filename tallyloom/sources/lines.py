"""Utilities for reading and parsing raw text lines.

Lines are represented as a DataFrame of `line_no` and `line`. `line_no` is any value that sorts in
file order: a number in tables, or a struct of file, block and row when read directly from files.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    decode,
    explode,
    expr,
    from_csv,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import StructType

from tallyloom.sources.scratch import materialize

# A code point that Unicode reserves for internal use.
_END_SENTINEL = "\ufdd0"


class ParseResult(NamedTuple):
    """Typed rows parsed from valid lines, and rejected lines with their raw text."""

    rows: DataFrame
    rejected: DataFrame


def file_order_key(metadata_col: str = "_metadata") -> Column:
    """Build a sort key that orders scanned rows by file path, then by position in the file."""
    return expr(
        f"named_struct('file', {metadata_col}.file_path, 'block', {metadata_col}.file_block_start, "
        "'row', monotonically_increasing_id())"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read UTF-8 text from a file, directory or glob on any file system the session can access."""
    return spark.read.text(path).select(
        file_order_key().alias("line_no"), expr("value AS line")
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with a 1-based line_no and file_no, numbering files in path order.

    A first pass counts the rows in each file block. Only those counts are sorted, never the rows.
    """
    lines = read_lines(spark, path).select("line_no.*", "line")
    block_stats = lines.groupBy("file", "block").agg(
        expr("count(*) AS n"), expr("min(row) AS first_row")
    )
    block_offsets = block_stats.selectExpr(
        "file",
        "block",
        "sum(n) OVER (ORDER BY file, block) - n - first_row + 1 AS shift",
        "dense_rank() OVER (ORDER BY file) AS file_no",
    )
    numbered_df = lines.join(materialize(block_offsets), ["file", "block"])
    return numbered_df.select(expr("row + shift AS line_no"), "file_no", "line")


def ensure_min_partitions(lines: DataFrame) -> DataFrame:
    """Repartition before expensive parsing if the partitions would use at most half the cores."""
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines
        if 2 * lines.rdd.getNumPartitions() > parallelism
        else lines.repartition(parallelism)
    )


def split_valid_invalid(
    lines: DataFrame, is_valid: Column
) -> tuple[DataFrame, DataFrame]:
    """Split lines into (valid, invalid) by a predicate, treating a null result as invalid."""
    return lines.filter(is_valid), lines.filter(~is_valid.eqNullSafe(True))


def parse_delimited(
    lines: DataFrame,
    schema: str,
    options: Mapping[str, str],
    parsers: Mapping[str, Callable[[Column], Column]] | None = None,
) -> ParseResult:
    """Parse lines into line_no and the schema's fields, using Spark's CSV options.

    Every line is either parsed or rejected, and extra fields are ignored. A line is rejected with
    a `status` if it has too few fields (which an unclosed quote also causes), or if a value fails
    its type cast or its custom parser in `parsers`.
    """
    fields = StructType.fromDDL(schema)
    if encoding := options.get("encoding"):
        lines = lines.withColumn("line", decode(col("line").cast("binary"), encoding))
    # Append the sentinel as an extra field, so it is parsed only when a line has too few fields.
    line_with_sentinel = concat("line", lit(options.get("sep", ",") + _END_SENTINEL))
    raw_fields = from_csv(
        line_with_sentinel,
        ", ".join(f"{name} string" for name in fields.names),
        options,
    )
    values = {f.name: col(f"texts.{f.name}").try_cast(f.dataType) for f in fields}
    values |= {
        name: parse(col(f"texts.{name}")) for name, parse in (parsers or {}).items()
    }
    has_too_few_fields = reduce(
        or_, (col(f"texts.{name}").contains(_END_SENTINEL) for name in values)
    )
    parse_failures = (
        isnotnull(f"texts.{name}") & isnull(value) for name, value in values.items()
    )
    status = when(has_too_few_fields, "too_few_fields").when(
        reduce(or_, parse_failures), "bad_value"
    )
    # explode() blocks predicate pushdown, which would reparse the line for every field checked.
    validated_df = lines.withColumn("texts", explode(array(raw_fields))).withColumn(
        "status", status
    )
    valid_df, rejected_df = split_valid_invalid(validated_df, isnull("status"))
    parsed_df = valid_df.select(
        "line_no", *(value.alias(name) for name, value in values.items())
    )
    return ParseResult(parsed_df, rejected_df.select("line_no", "line", "status"))
