"""Utilities for ragged arrays (flat values plus offsets) and conversion to and from Arrow."""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

_WORD_END = re.compile(rb"[!-~](?=[ \n])")


def sizes_to_offsets(sizes) -> np.ndarray:
    """Return the start offset of each item, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def get_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `values`, split at the given element offsets."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def slice_by_size(offsets: np.ndarray, size: int) -> list[slice]:
    """Group whole items into slices of about `size` elements; a slice's last item may exceed it."""
    return [
        slice(*bounds)
        for bounds in pairwise(run_offsets(offsets[:-1] // size).tolist())
    ]


def encode_in_chunks(encode: Callable, texts: pa.Array, size: int) -> pa.ListArray:
    """Encode texts in chunks of about `size` bytes and concatenate the results for each text.

    Long texts are split where a space or newline follows a visible ASCII character.
    """
    data, offsets = get_byte_buffers(texts)
    # Balance chunk sizes so that input just over the limit avoids the overhead of a tiny chunk.
    size = len(data) // max(len(data) // size, 1) + 1
    matches = (
        _WORD_END.search(data, start, start + size)
        for start in range(size, len(data), size)
    )
    splits = np.unique([*offsets, *(match.end() for match in matches if match)])
    chunks = binary_array(data, splits)
    encoded = pa.concat_arrays(
        [encode(chunks[rows]) for rows in slice_by_size(splits, size) or [slice(0)]]
    )
    return list_array(
        encoded.values, encoded.offsets.take(splits.searchsorted(offsets))
    )


def iter_releasing_memory(batches: Iterable) -> Iterator:
    """Yield batches, releasing unused Arrow memory after each one.

    Workers are reused across tasks, and Arrow's allocator would otherwise retain its peak memory.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `size` bytes in the `data` column."""
    for batch in iter_releasing_memory(batches):
        for rows in slice_by_size(get_byte_buffers(batch["data"])[1], size):
            yield batch[rows]


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple]:
    """Split batches wherever the `key` column changes, yielding (key value, slice) pairs."""
    for batch in iter_releasing_memory(batches):
        values = batch[key].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(run_offsets(values).tolist()):
            yield batch[key][start].as_py(), batch[start:stop]
