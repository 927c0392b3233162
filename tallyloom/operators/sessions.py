"""Sessionization: split each user's ratings wherever inactivity exceeds `gap` seconds.

Full and partial sessions have the columns user_id, started_at, ended_at and `n`, the rating count.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit

from tallyloom.operators.matching import filter_by_keys
from tallyloom.sources.scratch import checkpoint


def build_partial_sessions(ratings: DataFrame, gap: int) -> DataFrame:
    """Aggregate timestamped ratings into one partial session per user and `gap`-second bucket.

    A session cannot time out within a bucket. The number of partial sessions per user is therefore
    bounded by the time span, regardless of the number of ratings.
    """
    return (
        ratings.dropna(subset=["rated_at"])
        .groupBy("user_id", expr(f"floor(rated_at / {gap:d}) AS stretch"))
        .agg(
            expr("min(rated_at) AS started_at"),
            expr("max(rated_at) AS ended_at"),
            expr("count(*) AS n"),
        )
        .drop("stretch")
    )


def merge_sessions(partial_sessions: DataFrame, gap: int) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `gap` seconds apart."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "after_silence", col("started_at") - previous_end > gap
        )
        .withColumn("session", count_if("after_silence").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            expr("min(started_at) AS started_at"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(n) AS n"),
        )
        .drop("session")
    )


def session_changes(
    stored_sessions: DataFrame, partial_sessions: DataFrame, gap: int
) -> DataFrame:
    """Return session upserts, plus tombstones (`n` = 0) for stored sessions merged into others.

    Only stored sessions in or adjacent to a new partial session's time bucket are considered, so
    the rest of a user's history is neither shuffled to a single task nor rewritten.
    """
    new_buckets = partial_sessions.selectExpr(
        "user_id", f"floor(started_at / {gap:d}) AS stretch"
    )
    bucket_range = (
        f"sequence(floor(started_at / {gap:d}) - 1, floor(ended_at / {gap:d}) + 1)"
    )
    bucketed = stored_sessions.filter("n > 0").withColumn(
        "stretch", explode(expr(bucket_range))
    )
    affected = checkpoint(
        filter_by_keys(bucketed, new_buckets).drop("stretch").distinct()
    )
    merged = merge_sessions(partial_sessions.unionByName(affected), gap)
    return (
        merged.unionByName(affected.withColumn("n", lit(0)))
        .groupBy("user_id", "started_at")
        .agg(expr("max(ended_at) AS ended_at"), expr("max(n) AS n"))
    )
