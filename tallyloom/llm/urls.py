"""URL allowlists and blocklists, matched by hashed expressions, in pure Spark SQL.

An *expression* is a host suffix plus a path prefix. A rule is one expression and a URL expands to
several, which turns pattern matching into an equi-join that scales to lists of any length.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    split,
    struct,
    substring,
    translate,
    when,
)
from pyspark.sql.types import ArrayType, IntegerType, StringType

from tallyloom.functions.literals import array_literal
from tallyloom.llm.corpus import null_to_empty, sha256
from tallyloom.operators.skew import skew_aware_join
from tallyloom.sources.scratch import SaveResult, materialize, save_with_metrics

PREFIX_BYTES = 4
# Broadcast threshold for the rule table, including its digests.
BROADCAST_BYTES = 2**24

_PARTS = "://([^/?#]*)([^?#]*)([^#]*)"


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def split_url(url: str) -> tuple[Column, Column, Column]:
    """Split a URL column into host (ASCII-lowercased), path and query (including the `?`).

    The host is everything between the first `://` and the path. Without `://` all three are empty.
    """
    host, path, query = (
        regexp_extract(null_to_empty(url), _PARTS, group) for group in (1, 2, 3)
    )
    return _ascii_lower(host), path, query


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build a rule table from a short list of (verdict, host, path) tuples."""
    exploded = spark.range(1).select(
        explode(array_literal(rules, ArrayType(StringType())))
    )
    return exploded.selectExpr("col[0] AS verdict", "col[1] AS host", "col[2] AS path")


def _hashes(host: Column, path: Column) -> list[Column]:
    # `?` is a safe delimiter because it never occurs in a URL's host or path.
    digest = sha256(concat(host, lit("?"), path))
    return [substring(digest, 1, PREFIX_BYTES).alias("prefix"), digest.alias("digest")]


def _compile_rules(rules: DataFrame) -> SaveResult:
    """Materialize each rule's prefix, `listed` digest and `precedence`, with size and shape metrics."""
    host = _ascii_lower(col("host"))
    path = null_to_empty("path")
    rule = concat(host, path)
    precedence = struct(
        length(rule).alias("length"),
        (col("verdict") == "block").alias("blocks"),
        length(host).alias("host_length"),
        rule.alias("rule"),
        "verdict",
    )
    shape_columns = [
        F.size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
    ]
    compiled_rules = (
        rules.dropna(subset=["verdict", "host"])
        .groupBy(*_hashes(host, path), *shape_columns)
        .agg(F.max(precedence).alias("precedence"))
        .withColumnRenamed("digest", "listed")
    )
    return save_with_metrics(
        compiled_rules,
        materialize,
        bytes=expr("coalesce(sum(octet_length(precedence.rule) + 128), 0)"),
        labels=collect_set("labels"),
        path_lengths=collect_set("path_length"),
    )


def _lookup_expressions(
    urls: DataFrame, labels: Sequence[int], path_lengths: Sequence[int]
) -> DataFrame:
    """Expand each URL to (serial, prefix, digest) for the rules' host label counts and path lengths."""

    def explode_sizes(max_size: Column, sizes: Sequence[int]) -> Column:
        size_array = array_literal(sorted(sizes), IntegerType())
        return explode(F.filter(size_array, lambda size: size <= max_size))

    host_suffix = expr("substring_index(host, '.', -labels)")
    path_prefix = left("path", "length")
    return (
        urls.withColumn("labels", explode_sizes(F.size(split("host", r"\.")), labels))
        .withColumn("length", explode_sizes(length("path"), path_lengths))
        .select("serial", *_hashes(host_suffix, path_prefix))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return page_id, host, path, the best matching `rule` and its `verdict` for each page.

    `rules` has verdict ("allow" or "block"), host and path. A rule matches URLs on its host or any
    subdomain whose path starts with the rule's path. The longest rule takes precedence; ties go to
    block rules, then to the longer host. Unmatched and null URLs get a null rule and the `default`
    verdict.

    Duplicate pages each get a row. Rules with a null verdict or host are ignored, and a rule with a
    null path matches every path.
    """
    host, path, _ = split_url("url")
    row_id = monotonically_increasing_id().alias("serial")
    urls = materialize(
        pages.select(row_id, "page_id", host.alias("host"), path.alias("path"))
    )

    compiled_rules, _, metrics = _compile_rules(rules)
    compiled_rules = compiled_rules.select("prefix", "listed", "precedence")
    expressions = _lookup_expressions(urls, metrics["labels"], metrics["path_lengths"])
    if metrics["bytes"] <= BROADCAST_BYTES:
        candidates = expressions.join(broadcast(compiled_rules), "prefix")
    else:
        candidates = skew_aware_join(
            materialize(expressions), compiled_rules, ["prefix"]
        )

    match_precedence = when(col("digest") == col("listed"), col("precedence"))
    best_matches = candidates.groupBy("serial").agg(
        F.max(match_precedence).alias("best")
    )
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return urls.join(best_matches, "serial", "left").select(
        "page_id", "host", "path", "best.rule", verdict
    )
