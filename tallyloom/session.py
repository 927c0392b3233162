"""Spark session configuration and parallelism helpers."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_ACTIONS = 5
# Minimum rows to justify a separate task, and the target maximum rows per task.
MIN_TASK_ROWS = 10_000
MAX_TASK_ROWS = 500_000
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Iterative jobs write a checkpoint per iteration; let Spark clean up unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming counts keep state for every word or movie; store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a call site costs several JVM calls for every Column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect job results."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def preserve_checkpoint_partitioning(
    spark: SparkSession,
) -> AbstractContextManager[None]:
    """Temporarily disable adaptive query execution so checkpoints retain their partitioning.

    Later operations on the same key then avoid a shuffle. Adaptive plans do not expose their output
    partitioning to checkpoints.
    """
    return setting(spark, "spark.sql.adaptive.enabled", "false")


def allow_subset_key_joins(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily let joins skip shuffling a side partitioned by a subset of the join keys."""
    return setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_count(
    spark: SparkSession,
    total_work: float,
    work_per_task: int,
    max_shuffle_multiple: int = 1,
) -> int:
    """Return the task count for a workload, capped at a multiple of the shuffle partition count."""
    return min(
        max_shuffle_multiple * get_shuffle_partitions(spark),
        int(total_work / work_per_task) + 1,
    )


def get_task_count_for_rows(spark: SparkSession, row_count: float) -> int:
    """Return a task count that bounds the rows per task and uses all cores given enough rows.

    The result is independent of the shuffle partition count. Adaptive query execution sizes
    partitions by compressed bytes, so it can assign millions of narrow rows to a single task.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, int(row_count / MIN_TASK_ROWS) + 1
    )
    return max(parallelism, int(row_count / MAX_TASK_ROWS) + 1)


def run_concurrently(spark: SparkSession, actions: Iterable[Callable]) -> list:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:
        # Wrap each action separately so it gets its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
