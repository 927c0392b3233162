"""Top-k, minimum and latest-row operators. Each reduces its input before any shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, row_number, struct

from tallyloom.sources.scratch import checkpoint

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows in the given order, with a 1-based rank in `place`."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_k_per_group(df: DataFrame, group_col: str, order: Order, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based rank in `place`.

    Spark applies the limit on the map side too, so a skewed group shuffles only `k` rows per task.
    """
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", rank).filter(f"place <= {k:d}")


def join_labels(ranked_df: DataFrame, labels: DataFrame, key: str, k: int) -> DataFrame:
    """Left-join `labels` to a top-`k` result, preserving rank order.

    The top-`k` keys are broadcast to filter the labels, so the full label table is never shuffled.
    """
    ranked_df = checkpoint(ranked_df.limit(k))
    matched_labels = labels.join(broadcast(ranked_df.select(key)), key, "left_semi")
    return ranked_df.join(matched_labels, key, "left").orderBy("place").limit(k)


def count_by_key(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count the rows per key as `n`. Null is grouped like any other value."""
    return df.groupBy(*keys).agg(expr("count(*) AS n"))


def sum_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Sum all non-key columns for each key."""
    sums = [expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def rows_at_minimum(df: DataFrame, column: str) -> DataFrame:
    """Return all rows with the minimum value of `column`."""
    return df.filter(col(column) == df.agg(F.min(column)).scalar())


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order` (nulls first), plus any extra `aggregates`."""
    value_cols = [column for column in df.columns if column not in (*keys, *order)]
    aggregated = df.groupBy(*keys).agg(
        F.max(struct(*order, *value_cols)).alias("last"), *aggregates
    )
    return aggregated.select("*", "last.*").drop("last")
