"""A cuckoo filter over digests, and the index bucket that uses it to prefilter text lookups.

See Fan et al., "Cuckoo filter: practically better than Bloom" (2014).
"""

import struct
from array import array
from collections.abc import Collection
from functools import cached_property
from itertools import groupby
from operator import itemgetter
from random import Random
from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import zstandard

from tallyloom.llm.kernels.arrays import (
    split_batches_by_key,
    iter_releasing_memory,
    run_offsets,
)
from tallyloom.llm.kernels.files import Folder

SLOTS_PER_FILTER_BUCKET = 4
MAX_KICKS = 250
INITIAL_FILTER_BUCKETS = 16

RESULT_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "keep_id": pa.int64(),
        "copies": pa.int64(),
        "found": pa.bool_(),
        "bucket": pa.int64(),
        "slots": pa.binary(),
        "key_files": pa.list_(pa.string()),
    }
)
_KEYS_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "doc_id": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


class CuckooFilter:
    """A set of digests stored as 16-bit fingerprints, each in one of two four-slot buckets.

    There are no false negatives, and the false positive rate is about 1 in 10,000.
    """

    def __init__(
        self, slots: bytes = bytes(2 * SLOTS_PER_FILTER_BUCKET * INITIAL_FILTER_BUCKETS)
    ):
        self._slots = array("H", slots)
        self._mask = len(self._slots) // SLOTS_PER_FILTER_BUCKET - 1

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        return self._find(*self._place(digest)) is not None

    def add(self, digest: bytes) -> bool:
        """Add a digest. Return False on overflow, which drops a member and requires a rebuild."""
        fingerprint, *buckets = self._place(digest)
        rng = None
        for _ in range(MAX_KICKS):
            if (free_slot := self._find(0, *buckets)) is not None:
                self._slots[free_slot] = fingerprint
                return True
            rng = rng or Random(digest)
            bucket = rng.choice(buckets)
            slot = bucket * SLOTS_PER_FILTER_BUCKET + rng.randrange(
                SLOTS_PER_FILTER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            buckets = [self._other(bucket, fingerprint)]
        return False

    def remove(self, digest: bytes) -> None:
        """Remove a digest that is known to be a member."""
        self._slots[self._find(*self._place(digest))] = 0

    def grown(self, digests: Collection[bytes]) -> Self:
        """Build a new filter from `digests` with at least twice the capacity.

        Full digests are required because fingerprints cannot be rehashed into a larger table.
        """
        resized = type(self)(bytes(4 * len(self._slots)))
        return resized if all(map(resized.add, digests)) else resized.grown(digests)

    def _place(self, digest: bytes) -> tuple[int, int, int]:
        bucket_hash, fingerprint_hash = struct.unpack_from("<QQ", digest)
        fingerprint = fingerprint_hash % 0xFFFF + 1
        bucket = bucket_hash & self._mask
        return fingerprint, bucket, self._other(bucket, fingerprint)

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x9E3779B97F4A7C15 >> 32)) & self._mask

    def _find(self, value: int, *buckets: int) -> int | None:
        slots = (
            slot
            for bucket in buckets
            for slot in range(
                bucket * SLOTS_PER_FILTER_BUCKET, (bucket + 1) * SLOTS_PER_FILTER_BUCKET
            )
        )
        return next((slot for slot in slots if self._slots[slot] == value), None)


class _Entry(NamedTuple):
    """An indexed digest, its source document and the storage location of its content."""

    digest: bytes
    doc_id: int | None
    file: str
    offset: int
    length: int


class Bucket:
    """One bucket of the index. Stored keys are loaded lazily, on a filter hit or overflow.

    `lookup`, `insert` and `delete` take a batch with digest, doc_id and content columns, and return
    the existing entry for each row's content, or None.
    """

    def __init__(
        self, folder: Folder, slots: bytes | None, key_files: list[str] | None
    ):
        self._folder = folder
        self._filter = CuckooFilter(slots) if slots else CuckooFilter()
        self._key_files = key_files or []
        self._added: dict[bytes, _Entry] = {}
        self._unflushed: dict[bytes, pa.Buffer] = {}
        self._shrunk = False

    def lookup(self, batch: pa.RecordBatch) -> list[_Entry | None]:
        """Return the matching entry for each row without modifying the bucket."""
        contents = (content.as_buffer() for content in batch["content"])
        return list(map(self._verified, batch["digest"].to_pylist(), contents))

    def insert(self, batch: pa.RecordBatch) -> list[_Entry | None]:
        """Store content that is not yet indexed, using the doc_id of its first occurrence."""
        matches = []
        compress = zstandard.ZstdCompressor(level=1).compress
        name, stream = self._folder.create(".texts")
        with stream:
            for row, content in zip(
                batch.select(["digest", "doc_id"]).to_pylist(), batch["content"]
            ):
                matches.append(self._verified(row["digest"], content.as_buffer()))
                if matches[-1] is None:
                    self._unflushed[row["digest"]] = content.as_buffer()
                    location = (
                        name,
                        stream.tell(),
                        stream.write(compress(content.as_buffer())),
                    )
                    self._add(_Entry(row["digest"], row["doc_id"], *location))
        self._unflushed.clear()
        return matches

    def delete(self, batch: pa.RecordBatch) -> list[_Entry | None]:
        """Delete verified matches. A false positive would remove another entry's fingerprint."""
        matches = self.lookup(batch)
        for entry in set(matches) - {None}:
            self._filter.remove(entry.digest)
            del self._stored[entry.digest]
            self._shrunk = True
        return matches

    def save(self) -> dict | None:
        """Write the changed keys and return the bucket's new state, or None if nothing changed."""
        if not self._added and not self._shrunk:
            return None
        entries, retained_files = (
            (self._stored, []) if self._shrunk else (self._added, self._key_files)
        )
        keys = pa.Table.from_pylist(
            [entry._asdict() for entry in entries.values()], _KEYS_SCHEMA
        )
        name, stream = self._folder.create(".keys")
        with stream:
            pq.write_table(keys, stream)
        return {"slots": bytes(self._filter), "key_files": [*retained_files, name]}

    @cached_property
    def _stored(self) -> dict[bytes, _Entry]:
        files = (
            pq.ParquetFile(pa.BufferReader(self._folder.read(n)))
            for n in self._key_files
        )
        return {
            row["digest"]: _Entry(**row)
            for file in files
            for row in file.read().to_pylist()
        }

    def _verified(self, digest: bytes, content: pa.Buffer) -> _Entry | None:
        if digest not in self._filter:
            return None
        entry = self._added.get(digest) or self._stored.get(digest)
        if entry and not content.equals(self._content(entry)):
            raise ValueError(
                f"the text stored under digest {digest.hex()} is another one"
            )
        return entry

    def _content(self, entry: _Entry) -> pa.Buffer:
        if entry.digest in self._unflushed:
            return self._unflushed[entry.digest]
        compressed = self._folder.read(entry.file, entry.offset, entry.length)
        return pa.py_buffer(zstandard.decompress(compressed))

    def _add(self, entry: _Entry) -> None:
        self._added[entry.digest] = entry
        if not self._filter.add(entry.digest):
            self._filter = self._filter.grown([*self._stored, *self._added])


def fold_copies(batches):
    """Deduplicate each batch by digest, keeping the lowest doc_id and counting rows in `copies`."""
    for batch in iter_releasing_memory(batches):
        order = pc.sort_indices(
            batch, [("digest", "ascending"), ("doc_id", "ascending")]
        )
        offsets = run_offsets(
            batch["digest"].take(order).to_numpy(zero_copy_only=False)
        )
        copies = pa.array(offsets[1:] - offsets[:-1])
        yield batch.take(order.take(offsets[:-1])).append_column("copies", copies)


def apply_to_buckets(batches, uri: str, action: str):
    """Run the `Bucket` method `action` on rows sorted by bucket, with each state row first.

    Yields RESULT_SCHEMA batches containing one row with a digest per input row and one row with
    `slots` per modified bucket.
    """
    with Folder(uri) as folder:
        for bucket_id, bucket_batches in groupby(
            split_batches_by_key(batches, "bucket"), itemgetter(0)
        ):
            bucket = None
            for _, batch in bucket_batches:
                if bucket is None:
                    slots, key_files = (
                        batch["slots"][0].as_py(),
                        batch["key_files"][0].as_py(),
                    )
                    bucket, batch = Bucket(folder, slots, key_files), (
                        batch[1:] if slots else batch
                    )
                if batch.num_rows:
                    results = batch.select(["digest", "doc_id", "copies"]).to_pylist()
                    for row, entry in zip(results, getattr(bucket, action)(batch)):
                        row["keep_id"] = entry.doc_id if entry else row["doc_id"]
                        row["found"] = entry is not None
                    yield pa.RecordBatch.from_pylist(results, RESULT_SCHEMA)
            if state := bucket.save():
                yield pa.RecordBatch.from_pylist(
                    [{"bucket": bucket_id, **state}], RESULT_SCHEMA
                )
