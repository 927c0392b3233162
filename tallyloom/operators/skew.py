"""Skew-aware joins for tables where one key holds a large share of the rows.

Each joins a large table of distinct rows to a numeric lookup table. A lookup known to be small is
broadcast, which avoids shuffling the large side. Otherwise both sides are shuffled, with every hot
key salted and its lookup rows replicated to each salt bucket.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from tallyloom.functions.literals import long_map_literal
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.scratch import checkpoint, save_with_metrics

# Broadcast threshold, as the total number of numeric values across all rows and columns.
BROADCAST_VALUES = 2_000_000
# A key with fewer rows is never worth salting, regardless of its share of the table.
MIN_SLICE_ROWS = 20_000
SAMPLES_PER_SLICE = 200
# Salt buckets are hash-partitioned. Many small ones balance better than large ones that may collide.
SLICE_FINENESS = 8


def rows_per_slice(spark: SparkSession, size: int) -> int:
    """Return the maximum rows of one key that a task should process, for a table of `size` rows."""
    return max(size // (2 * get_shuffle_partitions(spark)) + 1, MIN_SLICE_ROWS)


def find_hot_keys(rows: DataFrame, key: str, size: int | None = None) -> dict[int, int]:
    """Map each hot integer key to the number of salt buckets it needs.

    A hot key has over half the rows of an average partition, so there are fewer than twice as many
    hot keys as shuffle partitions. They are estimated from a sample, which affects only how work is
    distributed, never a result. Pass the row count as `size` if it is known.
    """
    size = rows.count() if size is None else size
    skew_threshold = rows_per_slice(rows.sparkSession, size)
    if size <= skew_threshold:
        return {}
    fraction = min(1.0, SAMPLES_PER_SLICE / skew_threshold)
    sample_counts = (
        rows.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
    )
    num_salts = ceil(SLICE_FINENESS * col("count") / (fraction * skew_threshold)).alias(
        "slices"
    )
    return dict(
        sorted(
            sample_counts.select(key, num_salts)
            .filter(f"slices > {SLICE_FINENESS}")
            .collect()
        )
    )


def apply_by_key(
    rows: DataFrame,
    key: str,
    hot_keys: Collection[int],
    transform: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply a transform that expands rows and then aggregates them within each non-null key.

    Non-hot keys are repartitioned first, so their expanded rows are never shuffled. The `hot_keys`
    stay distributed across tasks, and only their partial aggregates are shuffled.
    """
    is_hot = col(key).isin(list(hot_keys))
    num_partitions = num_partitions or get_shuffle_partitions(rows.sparkSession)
    non_hot_df = transform(
        rows.filter(~is_hot).repartition(num_partitions, key).sortWithinPartitions(key)
    )
    return (
        non_hot_df.unionByName(transform(rows.filter(is_hot)))
        if hot_keys
        else non_hot_df
    )


def fits_broadcast(size: int, values_per_row: int) -> bool:
    """Return whether a numeric table with `size` rows is small enough to broadcast."""
    return size * values_per_row <= BROADCAST_VALUES


def _salt_count(key: str, hot_keys: Mapping[int, int]) -> Column:
    return coalesce(
        try_element_at(long_map_literal(hot_keys), col(key).cast("bigint")), lit(1)
    )


def _add_salt(rows: DataFrame, key: str, hot_keys: Mapping[int, int]) -> DataFrame:
    # The salt is a deterministic row hash, so a retried task sends each row to the same partition.
    return rows.withColumn(
        "salt", pmod(xxhash64(*rows.columns), _salt_count(key, hot_keys))
    )


def _replicate_for_salts(
    lookup: DataFrame, key: str, hot_keys: Mapping[int, int]
) -> DataFrame:
    return lookup.withColumn(
        "salt", explode(sequence(lit(0), _salt_count(key, hot_keys) - 1))
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    hot_keys: Mapping[int, int],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti sort-merge join, salting the `hot_keys`."""
    if not hot_keys:
        return rows.join(lookup.hint("merge"), key, how)
    replicated = _replicate_for_salts(lookup, key, hot_keys).hint("merge")
    return (
        _add_salt(rows, key, hot_keys).join(replicated, [key, "salt"], how).drop("salt")
    )


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    size: int | None = None,
) -> DataFrame:
    """Join with the hot keys of `rows` salted. Supports keys and lookups of any type and width.

    The join keys must have the same types on both sides. `rows` is sampled first, so it should be a
    scan or a checkpoint.
    """
    key_hash = xxhash64(*keys)
    hot_keys = find_hot_keys(rows.select(key_hash.alias("slot")), "slot", size)
    if not hot_keys:
        return rows.join(lookup, list(keys), how)
    salted = _add_salt(rows.withColumn("slot", key_hash), "slot", hot_keys).drop("slot")
    replicated = _replicate_for_salts(
        lookup.withColumn("slot", key_hash), "slot", hot_keys
    ).drop("slot")
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")


def broadcast_or_salted_joins(
    rows: DataFrame,
    lookups: Mapping[str, DataFrame],
    how: str = "inner",
    size: int | None = None,
    values_per_row: int | None = None,
) -> DataFrame:
    """Join each lookup on its integer key, broadcasting it if small enough and salting otherwise.

    Each lookup is checkpointed and counted, unless `size` gives an upper bound on its row count.
    Pass `values_per_row` when the lookups contain arrays.
    """
    joined = rows
    for key, lookup in lookups.items():
        max_lookup_rows = size
        if size is None:
            lookup, max_lookup_rows, _ = save_with_metrics(lookup)
        if fits_broadcast(max_lookup_rows, values_per_row or len(lookup.columns)):
            joined = joined.join(broadcast(lookup), key, how)
        else:
            joined = salted_join(joined, lookup, key, find_hot_keys(rows, key), how)
    return joined


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    size: int | None = None,
    values_per_row: int | None = None,
) -> DataFrame:
    """Join a single lookup using `broadcast_or_salted_joins`."""
    return broadcast_or_salted_joins(rows, {key: lookup}, how, size, values_per_row)


class PrepartitionedTable:
    """A large table that can be joined repeatedly on the same key without being reshuffled.

    The rows are checkpointed and cached. They are partitioned by the key once, the first time
    that the other side is too large to broadcast. Exiting the `with` block unpersists the cache.
    """

    def __init__(self, rows: DataFrame, key: str):
        self._key = key
        self._pin(rows)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._cached.unpersist()

    def join(
        self, other: DataFrame, size: int, values_per_row: int | None = None
    ) -> DataFrame:
        """Inner-join with a numeric table of at most `size` rows."""
        if fits_broadcast(size, values_per_row or len(other.columns)):
            return self._cached.join(broadcast(other), self._key).drop("salt")
        if self._hot is None:
            self._partition()
        replicated = _replicate_for_salts(other, self._key, self._hot).hint("merge")
        return self._cached.join(replicated, [self._key, "salt"]).drop("salt")

    def replace(self, rows: DataFrame) -> None:
        """Replace the cached rows, usually with the subset of `self.rows` later iterations need."""
        previous = self._cached
        self._pin(rows)
        previous.unpersist()

    def _pin(self, rows: DataFrame) -> None:
        self.rows = checkpoint(rows)
        self._cached = self.rows.persist()
        self._hot = None

    def _partition(self) -> None:
        self._hot = find_hot_keys(self.rows, self._key)
        self._cached.unpersist()
        self._cached = (
            _add_salt(self.rows, self._key, self._hot)
            .repartition(
                get_shuffle_partitions(self.rows.sparkSession), self._key, "salt"
            )
            .sortWithinPartitions(self._key, "salt")
            .persist()
        )
