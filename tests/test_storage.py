"""Test scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from tallyloom.sources.outputs import write_table
from tallyloom.sources.scratch import (
    materialize,
    materialized,
    scratch_scope,
    get_scratch_root,
)
from tallyloom.stores import versioned
from tallyloom.stores.versioned import VersionedTable
from tests.comparison import assert_same_rows

SCHEMA = "key bigint, value string"


def mock_cluster_session(conf):
    """Return a mock cluster session with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_scratch_scope_removes_only_its_own_tables(spark):
    def create_scratch_table():
        (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
        return Path(urlparse(file).path)

    unscoped_path = create_scratch_table()
    with scratch_scope():
        scoped_path = create_scratch_table()
        assert scoped_path.exists()
    assert (
        unscoped_path.exists()
        and create_scratch_table().exists()
        and not scoped_path.exists()
    )


def test_materialized_decorator_removes_intermediate_tables(spark):
    @materialized
    def double_ids():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].selectExpr("2 * id")

    intermediate_dfs = []
    assert sorted(double_ids().collect()) == [(0,), (2,), (4,)]
    assert not any(
        Path(urlparse(file).path).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_cluster_uses_shared_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch"})
    assert get_scratch_root(session) == "hdfs:///scratch"


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_cluster_session({}))


def test_overwrite_replaces_table_and_archives_previous_version(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    assert write_table(spark.range(2), str(tmp_path), "numbers").count() == 2
    (archived_path,) = (tmp_path / "_superseded" / "numbers").iterdir()
    assert spark.read.parquet(str(archived_path)).count() == 3


def test_failed_overwrite_leaves_existing_table_readable(spark, tmp_path):
    write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(PySparkException, match="stop"):
        write_table(
            spark.range(8).filter("id < 7 OR raise_error('stop')"),
            str(tmp_path),
            "numbers",
        )
    assert spark.read.parquet(f"{tmp_path}/numbers").count() == 3


def test_commit_is_idempotent_per_batch_id(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    assert table.read().count() == 0
    for batch_id in ("2024/01.a", "b", "2024/01.a"):
        table.commit(spark.createDataFrame([(1, batch_id)], SCHEMA), batch_id)
    assert table.deliveries() == ["2024/01.a", "b"]
    assert_same_rows(table.read().collect(), [(1, "2024/01.a"), (1, "b")])


def test_compaction_preserves_appended_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 3)
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for batch_id in range(13):
        table.commit(
            spark.range(batch_id, batch_id + 1, numPartitions=1), str(batch_id)
        )
    assert sorted(row.id for row in table.read().collect()) == list(range(13))
    assert len(table.superseded()) == 10


def test_upserts_replace_rows_by_key_across_compactions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "FOLD_EVERY", 2)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {}
    for batch_id in range(7):
        rows_by_key = {
            key: [(key, f"{batch_id}a"), (key, f"{batch_id}b")]
            for key in (0, batch_id % 4)
        }
        expected.update(rows_by_key)
        table.commit(
            spark.createDataFrame(sum(rows_by_key.values(), []), SCHEMA), str(batch_id)
        )
        assert_same_rows(table.read().collect(), sum(expected.values(), []))
    assert_same_rows(
        table.read(only=spark.range(1, 2).toDF("key")).collect(), expected[1]
    )
    assert len(table.superseded()) == 4


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(spark.createDataFrame([(1, "old")], SCHEMA), "first")
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id = 7, raise_error('stop'), 'new') value"
    )
    with pytest.raises(PySparkException, match="stop"):
        table.commit(failing_df, "second")
    assert_same_rows(table.read().collect(), [(1, "old")])
    table.commit(spark.createDataFrame([(1, "new")], SCHEMA), "second")
    assert_same_rows(table.read().collect(), [(1, "new")])
