"""Persist intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tallyloom.session import setting
from tallyloom.sources.filesystem import resolve_hadoop_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`.

    Only a session on a single machine may leave that setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tallyloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to truncate the lineage."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch tables materialized inside the block when it exits."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory, deleted on scope exit or, if unscoped, application exit."""
    scratch_dir = new_scratch_path(spark, prefix)
    fs, hadoop_path = resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if scope := _scope.get():
        scope.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


def _append_and_reload(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, mode="append")
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write `rows` to a new scratch table that lasts until the scope or application ends.

    This costs slightly more than `checkpoint`, but enables column pruning and gives the optimizer
    the actual size instead of an estimate. Spark cleans up upstream shuffle files immediately.
    """
    return _append_and_reload(rows, create_scratch_dir(rows.sparkSession, "table"))


class IterationCheckpointer:
    """Materializes the state of each loop iteration, retaining only the latest."""

    def __init__(self):
        self._held = None

    def save(self, *parts: DataFrame) -> DataFrame:
        """Write the parts of the next state sequentially, then delete the previous state."""
        spark = parts[0].sparkSession
        state_dir = create_scratch_dir(spark, "state")
        for part in parts:
            state_df = _append_and_reload(part, state_dir)
        if self._held:
            fs, previous_path = resolve_hadoop_path(spark, self._held)
            fs.delete(previous_path, True)
        self._held = state_dir
        return state_df


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step to materialize its result and delete its intermediate scratch tables."""

    @wraps(step)
    def wrapper(*args, **kwargs) -> DataFrame:
        with ExitStack() as scope:
            token = _scope.set(scope)
            try:
                rows = step(*args, **kwargs)
            finally:
                _scope.reset(token)
            return materialize(rows)

    return wrapper


class SaveResult(NamedTuple):
    """A saved DataFrame with its row count and any additional metrics observed while saving."""

    rows: DataFrame
    size: int
    metrics: dict


def save_with_metrics(
    rows: DataFrame,
    save: Callable[[DataFrame], DataFrame] = checkpoint,
    **metrics: Column,
) -> SaveResult:
    """Save `rows` with `save`, collecting the row count and named metrics in the same pass."""
    observation = Observation()
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    saved_df = save(rows.observe(observation, expr("count(*) AS size"), *aggregates))
    observed_metrics = observation.get
    return SaveResult(saved_df, observed_metrics.pop("size"), observed_metrics)
