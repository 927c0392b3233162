"""Text export of movie pair scores: one `((movie1, movie2), (score, n))` line per pair."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.outputs import write_text


def write_pair_export(scores: DataFrame, output_dir: str) -> str:
    """Export movie1, movie2, score and num_pairs, replacing any prior export, and return the path.

    Scores are written with enough precision to round-trip exactly.
    """
    line_expr = (
        "concat('((', movie1, ', ', movie2, '), (', score, ', ', num_pairs, '))')"
    )
    return write_text(
        scores.selectExpr(f"{line_expr} AS line"), output_dir, "movie_pairs"
    )


def read_pair_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export back into movie1, movie2, score and num_pairs."""
    strip_parens_expr = "replace(replace(value, '('), ')')"
    fields = spark.read.text(path).selectExpr(
        f"split({strip_parens_expr}, ',') AS fields"
    )
    return fields.selectExpr(
        "CAST(fields[0] AS bigint) AS movie1",
        "CAST(fields[1] AS bigint) AS movie2",
        "CAST(fields[2] AS double) AS score",
        "CAST(fields[3] AS bigint) AS num_pairs",
    )
