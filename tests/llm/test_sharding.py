import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from tallyloom.llm.sharding import (
    assign_shards,
    find_reassigned_records,
    shard_for_key,
    write_shards,
)


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = dict(
        spark.range(80_000).groupBy(shard_for_key("id", [1, 0, 2, 5])).count().collect()
    )
    assert counts == pytest.approx({0: 10_000, 2: 20_000, 3: 50_000}, rel=0.03)


def test_resharding_minimizes_reassigned_records(spark):
    records = spark.range(22_000)
    counts_by_target = (
        find_reassigned_records(records, "id", [1] * 10, [1] * 11)
        .groupBy("to_shard")
        .count()
    )
    assert dict(counts_by_target.collect()) == pytest.approx({10: 2000}, rel=0.08)
    counts_by_source = (
        find_reassigned_records(records, "id", [1, 1, 2], [1, 0, 2])
        .groupBy("from_shard")
        .count()
    )
    assert dict(counts_by_source.collect()) == pytest.approx({1: 5500}, rel=0.08)


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(spark.range(500), "id", [1, 0, 3]), str(tmp_path))
    slots_by_shard = defaultdict(list)
    for file in sorted(tmp_path.glob("shards/shard=*/part-*")):
        slots_by_shard[file.parent.name] += pq.read_table(file)["slot"].to_pylist()
    assert (
        list(slots_by_shard) == ["shard=0", "shard=2"]
        and sum(map(len, slots_by_shard.values())) == 500
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", weights)
