"""Staged writes of tables and files to a job's output directory.

Outputs are staged in `_pending` and published only once complete, so a failed run leaves the
previous output readable. A rerun archives replaced outputs in `_superseded` and deletes nothing.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.sources.filesystem import move_if_present
from tallyloom.sources.scratch import new_scratch_path


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir`, or a new scratch path for callers that need only the returned rows."""
    return output_dir or new_scratch_path(spark, "output")


@contextmanager
def replacing(
    spark: SparkSession, output_dir: str, names: Iterable[str]
) -> Iterator[dict]:
    """Yield a staging path for each named output, and publish them if the block succeeds."""
    version = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_paths = {
        name: f"{output_dir}/_pending/{version}-{i}" for i, name in enumerate(names)
    }
    yield staging_paths
    for name, staging_path in staging_paths.items():
        move_if_present(
            spark, f"{output_dir}/{name}", f"{output_dir}/_superseded/{name}/{version}"
        )
        move_if_present(spark, staging_path, f"{output_dir}/{name}")


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write the Parquet table `<output_dir>/<name>` and read it back."""
    with replacing(df.sparkSession, output_dir, [name]) as staging_paths:
        df.write.parquet(staging_paths[name])
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/{name}")


def write_text(lines: DataFrame, output_dir: str, name: str) -> str:
    """Write the `line` column to the directory `<output_dir>/<name>` and return its path."""
    with replacing(lines.sparkSession, output_dir, [name]) as staging_paths:
        lines.select("line").write.text(staging_paths[name])
    return f"{output_dir}/{name}"
