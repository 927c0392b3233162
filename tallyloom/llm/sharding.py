"""Sharding by weighted rendezvous hashing, in pure Spark SQL.

Each shard is scored from a hash of the record's key, and the highest-scoring shard gets the record.
Scores do not depend on the other shards, so adding, removing or reweighting one shard only moves
records into or out of that shard. See Schindelhauer and Schomaker, "Weighted distributed hash
tables" (2005).

Weights are indexed by shard number. To retire a shard, set its weight to 0.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    log,
    monotonically_increasing_id,
    shiftrightunsigned,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from tallyloom.functions.literals import array_literal
from tallyloom.operators.ordinals import row_number_by_key
from tallyloom.sources.outputs import replacing
from tallyloom.sources.scratch import materialize


def shard_for_key(key: Column | str, weights: Sequence[float]) -> Column:
    """Return a key's shard number. A shard's expected key count is proportional to its weight.

    Null is a valid key. The hash depends on the key's data type, so keep it the same between runs.
    """
    if not any(weights) or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError(
            "weights must be finite and not negative, and one must be positive"
        )

    def score_shard(weight: Column, shard: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(key, shard), 12) + 0.5) / 2.0**52
        return struct((-weight / log(uniform)).alias("score"), shard.alias("shard"))

    return array_max(transform(array_literal(weights, DoubleType()), score_shard)).shard


def assign_shards(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add each record's `shard` and `slot`, a contiguous zero-based index within the shard.

    Slots are ordered by key hash, giving a stable pseudo-random order, and no shard is sorted in a
    single task. Records with the same key, including null, share a shard but get distinct slots.
    Existing `shard` and `slot` columns are overwritten.
    """
    row_id = monotonically_increasing_id()
    sort_key = struct(xxhash64(key).alias("draw"), row_id.alias("serial"))
    shard = shard_for_key(key, weights)
    sharded = records.select(
        struct("*").alias("row"), shard.alias("shard"), sort_key.alias("order")
    )
    numbered = row_number_by_key(materialize(sharded), "shard", "order", "place")
    row = (
        col("row").withField("shard", col("shard")).withField("slot", col("place") - 1)
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, output_dir: str, name: str = "shards") -> str:
    """Write the result of `assign_shards` partitioned by shard, and return the output path.

    A large shard is written by multiple tasks. Its files, sorted by name, are in slot order.
    """
    spark = sharded.sparkSession
    sorted_records = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    with replacing(spark, output_dir, [name]) as staging_paths:
        sorted_records.write.partitionBy("shard").parquet(staging_paths[name])
    return f"{output_dir}/{name}"


def find_reassigned_records(
    records: DataFrame, key: str, weights: Sequence[float], new_weights: Sequence[float]
) -> DataFrame:
    """Return the records that move under `new_weights`, with their `from_shard` and `to_shard`."""
    shard_columns = {
        "from_shard": shard_for_key(key, weights),
        "to_shard": shard_for_key(key, new_weights),
    }
    return records.withColumns(shard_columns).filter("from_shard != to_shard")
