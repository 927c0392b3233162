"""Versioned Parquet tables with atomic, exactly-once batch commits."""

import uuid
from collections.abc import Callable, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, rank

from tallyloom.operators.matching import filter_by_keys
from tallyloom.sources.filesystem import list_child_names, create_marker

# Every 8th batch is compacted with the previous 7, every 64th with the previous 63, and so on.
# The number of directories to read and of rewrites per row then both grow only logarithmically.
FOLD_EVERY = 8


class _Commit(NamedTuple):
    """A commit whose directory holds one batch compacted with the previous `span` - 1 batches."""

    span: int
    folder: str
    delivery: str


def _compaction_span(version: int) -> int:
    return (
        1
        if version % FOLD_EVERY
        else FOLD_EVERY * _compaction_span(version // FOLD_EVERY)
    )


def _get_active_commits(commits: Sequence[_Commit]) -> list[_Commit]:
    """Return the commits not superseded by a later compaction, oldest first."""
    active_commits, end = [], len(commits)
    while end > 0:
        active_commits.insert(0, commits[end - 1])
        end -= active_commits[0].span
    return active_commits


def _union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    """Union all layers, tagging each row with its `layer` index."""
    tagged_layers = [
        rows.selectExpr("*", f"{index} AS layer") for index, rows in enumerate(layers)
    ]
    return reduce(DataFrame.unionByName, tagged_layers)


def compute_fingerprint(rows: DataFrame) -> str:
    """Compute an order-independent content hash for use as a batch ID. Assumes distinct rows."""
    row_count, digest = rows.selectExpr(
        "count(*)", "hex(coalesce(bit_xor(xxhash64(*)), 0))"
    ).first()
    return f"{row_count}-{digest}"


class VersionedTable:
    """A single-writer table updated in named batches (deliveries).

    Each batch is written to a new directory and becomes visible only once its marker appears in
    `_commits`. An interrupted write therefore leaves the table unchanged, and a replayed batch is
    detected by its ID. No files are overwritten or deleted.

    Without `keys`, rows are appended. With `keys`, which must be non-null, rows are upserted,
    replacing all earlier rows with the same keys. In both modes a batch holds only its changes.
    In append mode, an optional `combine` function runs whenever multiple layers are merged.

    Files are sorted by `order` (the keys by default) to enable data skipping when reading nearby keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
        combine: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = list(keys)
        self._order = list(order or keys)
        self._combine = combine
        self._seen: list[_Commit] = []

    def deliveries(self) -> list[str]:
        """Return the IDs of the committed batches, oldest first."""
        return [commit.delivery for commit in self._commits()]

    def layers(self) -> list[DataFrame]:
        """Return one unmerged DataFrame per active commit, oldest first."""
        return [
            self._scan(commit.folder) for commit in _get_active_commits(self._commits())
        ] or [self._scan()]

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current snapshot, optionally filtered to the keys in `only`.

        With `only`, just the matching rows are shuffled, regardless of the table's history.
        """
        layers = self.layers()
        if only is None:
            return self._overlay(layers)
        return self._newest(filter_by_keys(_union_layers(layers), only), len(layers))

    def commit(self, rows: DataFrame, batch_id: str) -> None:
        """Commit a batch of rows, unless `batch_id` has already been committed."""
        commits = self._commits()
        if any(commit.delivery == batch_id for commit in commits):
            return
        version = len(commits) + 1
        span = _compaction_span(version)
        dir_name = uuid.uuid4().hex
        layers_to_compact = [
            self._scan(commit.folder)
            for commit in _get_active_commits(commits[version - span :])
        ]
        layer = self._overlay([*layers_to_compact, rows])
        layer = layer.sortWithinPartitions(self._order) if self._order else layer
        layer.write.parquet(f"{self._path}/{dir_name}")
        marker = f"{version:010d}.{span}.{dir_name}.{quote(batch_id, safe='')}"
        create_marker(self._spark, f"{self._path}/_commits/{marker}")

    def superseded(self) -> list[str]:
        """Return the directories new readers no longer need, for cleanup by a retention policy."""
        commits = self._commits()
        active_commits = set(_get_active_commits(commits))
        return [commit.folder for commit in commits if commit not in active_commits]

    def _commits(self) -> list[_Commit]:
        """Return all commits. Results are cached, so later calls fetch only new markers."""
        commits = list(self._seen)
        prefix = f"{len(commits) + 1:010d}" if commits else ""
        while markers := list_child_names(
            self._spark, f"{self._path}/_commits", prefix
        ):
            for _, span, dir_name, encoded_batch_id in (
                marker.split(".", 3) for marker in markers
            ):
                commits.append(
                    _Commit(
                        int(span), f"{self._path}/{dir_name}", unquote(encoded_batch_id)
                    )
                )
            prefix = f"{len(commits) + 1:010d}"
        # Swap the cache atomically, because a streaming thread and a reader may run concurrently.
        self._seen = commits
        return commits

    def _scan(self, *paths: str) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _overlay(self, layers: Sequence[DataFrame]) -> DataFrame:
        """Merge layers, taking each key's rows from the latest layer that contains the key."""
        if not self._keys or len(layers) == 1:
            return self._newest(_union_layers(layers), len(layers))
        # The base layer is by far the largest, so anti-join it to keep it out of the window.
        base_df, *delta_layers = layers
        changes = _union_layers(delta_layers)
        unchanged_df = base_df.join(changes, self._keys, "left_anti").select(
            base_df.columns
        )
        return unchanged_df.unionByName(self._newest(changes, len(delta_layers)))

    def _newest(self, unioned_df: DataFrame, num_layers: int) -> DataFrame:
        if self._combine and num_layers > 1:
            return self._combine(unioned_df.drop("layer"))
        if self._keys and num_layers > 1:
            latest_first_window = Window.partitionBy(*self._keys).orderBy(desc("layer"))
            unioned_df = unioned_df.withColumn(
                "layer", rank().over(latest_first_window)
            ).filter("layer = 1")
        return unioned_df.drop("layer")
