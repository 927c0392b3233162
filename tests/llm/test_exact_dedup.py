import hashlib

import pyarrow as pa
import pytest
from tallyloom.llm.exact_dedup import TextIndex
from tallyloom.llm.kernels.cuckoo import Bucket, CuckooFilter, fold_copies
from tallyloom.llm.kernels.files import Folder
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents


def make_record_batch(doc_ids) -> pa.RecordBatch:
    contents = [str(doc_id).encode() for doc_id in doc_ids]
    digests = [hashlib.sha256(content).digest() for content in contents]
    return pa.record_batch(
        {"digest": digests, "doc_id": list(doc_ids), "content": contents}
    )


def test_index_persists_inserts_and_deletes_across_runs(spark, tmp_path):
    def insert(*rows):
        result_df = TextIndex(spark, str(tmp_path), len(rows)).insert(
            documents(spark, rows)
        )
        return sorted(result_df.select("doc_id", "keep_id", "kept").collect())

    initial_rows = [(5, "a b"), (6, "a\tb"), (7, "c")]
    assert (
        insert(*initial_rows)
        == insert(*initial_rows)
        == [(5, 5, True), (6, 5, False), (7, 7, True)]
    )
    assert insert((1, "a  b"), (2, "d")) == [(1, 5, False), (2, 2, True)]

    index = TextIndex(spark, str(tmp_path))
    deleted_df = index.delete(
        documents(spark, [(0, "a b"), (0, "a b"), (0, "never there")])
    )
    assert [row.keep_id for row in deleted_df.collect()] == [5]
    lookup_df = index.lookup(documents(spark, [(1, "a b"), (2, "c"), (3, None)]))
    assert_same_rows(
        lookup_df.collect(), [(1, False, None), (2, True, 7), (3, False, None)]
    )
    assert insert((9, "a b")) == [(9, 9, True)]


def test_filter_reaches_high_load_factor_with_few_false_positives():
    members = make_record_batch(range(3700))["digest"].to_pylist()
    non_members = make_record_batch(range(-50_000, 0))["digest"].to_pylist()
    cuckoo_filter = CuckooFilter().grown(members)
    assert len(bytes(cuckoo_filter)) == 2 * 4096
    assert sum(digest in cuckoo_filter for digest in non_members) < 20
    for digest in members[::2]:
        cuckoo_filter.remove(digest)
    assert all(digest in cuckoo_filter for digest in members[1::2])
    assert sum(digest in cuckoo_filter for digest in members[::2]) < 3


def test_bucket_resizes_from_stored_keys_on_overflow_and_rejects_false_positives(
    tmp_path,
):
    with Folder(str(tmp_path)) as folder:
        state = {"slots": None, "key_files": None}
        for doc_ids in (range(50), range(50, 3700)):
            bucket = Bucket(folder, **state)
            assert not any(bucket.insert(make_record_batch(doc_ids)))
            state = bucket.save()
        bucket, non_members = Bucket(folder, **state), make_record_batch(
            range(-50_000, 0)
        )
        assert [
            entry.doc_id for entry in bucket.lookup(make_record_batch(range(3700)))
        ] == list(range(3700))
        cuckoo_filter = CuckooFilter(state["slots"])
        assert any(
            digest in cuckoo_filter for digest in non_members["digest"].to_pylist()
        )
        assert not any(bucket.delete(non_members)) and bucket.save() is None


def test_filter_miss_does_not_read_key_files(tmp_path):
    bucket = Bucket(Folder(str(tmp_path)), bytes(CuckooFilter()), ["no such file"])
    assert bucket.insert(make_record_batch([1, 2])) == [None, None]


def test_lookup_raises_on_digest_collision(tmp_path):
    with Folder(str(tmp_path)) as folder:
        bucket = Bucket(folder, None, None)
        bucket.insert(make_record_batch([1]))
        # Simulate a collision: same digest, different content.
        with pytest.raises(ValueError, match="another one"):
            bucket.lookup(
                make_record_batch([1]).set_column(2, "content", pa.array([b"other"]))
            )


def test_hot_key_is_deduplicated_within_batch():
    batch = make_record_batch([3] * 1000).set_column(
        1, "doc_id", pa.array([None, *range(999, 0, -1)])
    )
    (deduplicated,) = fold_copies([batch])
    assert deduplicated.select(["doc_id", "copies"]).to_pylist() == [
        {"doc_id": 1, "copies": 1000}
    ]
