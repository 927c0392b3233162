"""Word frequency jobs for books."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    ln,
    pmod,
    spark_partition_id,
)

from tallyloom.functions.numeric import rounded_sort_key
from tallyloom.functions.text import ascii_only, explode_words
from tallyloom.operators.ranking import count_by_key, top_k_per_group
from tallyloom.operators.skew import broadcast_or_salted_join, skew_aware_join
from tallyloom.sources.lines import ensure_min_partitions, read_lines
from tallyloom.sources.scratch import checkpoint, materialize
from tallyloom.sources.tables import read_table

# Merge sketches in two stages so that no single task has to read every partial sketch.
SKETCH_MERGERS = 512


def _read_book_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "book_lines"))


def word_counts(spark: SparkSession, books_path: str) -> DataFrame:
    """Count the words in UTF-8 text files, sorted by ascending frequency.

    `display` is the word with non-ASCII characters removed. Words with an empty `display` are
    dropped, and distinct words with the same `display` are not merged. Ties share a `count_rank`.
    """
    vocabulary = checkpoint(
        count_by_key(
            read_lines(spark, books_path).select(explode_words("line")), "word"
        )
    )
    display_words = vocabulary.withColumn("display", ascii_only(col("word"))).filter(
        "display != ''"
    )
    # T occurrences yield at most sqrt(2T) distinct counts, so the unpartitioned window is small.
    num_rarer_words = F.sum("count").over(Window.orderBy("n")) - col("count")
    ranks = (
        display_words.groupBy("n")
        .count()
        .select("n", (num_rarer_words + 1).alias("count_rank"))
    )
    ranked = broadcast_or_salted_join(display_words, ranks, "n")
    return ranked.select("word", "display", "n", "count_rank").orderBy("n", "word")


def book_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top `k` keywords for each book, ranked by TF-IDF."""
    occurrences = _read_book_lines(spark, data_dir).select(
        "book_id", explode_words("line")
    )
    term_freq = materialize(count_by_key(occurrences, "book_id", "word"))
    num_books = term_freq.select(count_distinct("book_id")).scalar()
    doc_freq = materialize(term_freq.groupBy("word").agg(expr("count(*) AS n_books")))
    tf_idf = skew_aware_join(term_freq, doc_freq, ["word"]).withColumn(
        "weight", col("n") * ln(num_books / col("n_books"))
    )
    keywords = top_k_per_group(
        tf_idf, "book_id", [rounded_sort_key(col("weight"), 6).desc(), "word"], k
    )
    return keywords.select("book_id", "place", "word", "n", "n_books", "weight")


def approx_frequent_words(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Estimate which words account for at least 1 / `one_in` of all occurrences.

    Each task builds a fixed-size frequent-items sketch, so the vocabulary is never shuffled. With
    c counters the error is below 3.5/c of the total count, here less than a fifth of the threshold.
    Filtering at 75% of the threshold therefore gives no false negatives, and no false positives
    below half the threshold.
    """
    num_counters = 20 * one_in
    merge_bucket = pmod(spark_partition_id(), SKETCH_MERGERS)
    sketches = (
        _read_book_lines(spark, data_dir)
        .select(explode_words("line"))
        .withColumn("merger", merge_bucket)
        .groupBy("merger")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_counters}) sketch"),
            expr("count(*) n"),
        )
    )
    # Group by a constant so empty partitions emit no sketch; Spark cannot serialise an empty one.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        expr("sum(n) AS total"),
    )
    return (
        merged.selectExpr(
            "total", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))"
        )
        .filter(f"count >= 0.75D * total / {one_in}")
        .selectExpr("item AS word", "count AS n_estimate")
    )
