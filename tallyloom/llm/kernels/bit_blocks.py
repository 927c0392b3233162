"""Read and write blocks of fixed-width, bit-packed token ids.

Each block contains whole documents. All numbers are little-endian:

    magic "TLTB" | bits per id: uint32 | document count: uint64 | token count: uint64
    per document: doc_id: int64 | token count: uint32 | doc_id null flag: uint8
    token ids, least significant bit first, padded to a byte boundary
"""

import struct
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

from tallyloom.llm.kernels.arrays import (
    binary_array,
    split_batches_by_bytes,
    sizes_to_offsets,
)
from tallyloom.llm.kernels.files import Folder

_MAGIC = b"TLTB"
_HEADER_FORMAT = "<4sIQQ"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4"), ("unnamed", "?")])


def pack_bits(ids: np.ndarray, width: int) -> bytes:
    """Pack the lowest `width` bits of each id into a contiguous bit stream."""
    id_bytes = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    bits = np.unpackbits(id_bytes, axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bits(
    packed: bytes, width: int, count: int, skip_bits: int = 0
) -> np.ndarray:
    """Unpack `count` ids of `width` bits in 8 lanes, as every eighth id has the same alignment."""
    num_groups = -(-count // 8)
    padded = packed + bytes(width + 8)
    ids = np.empty((num_groups, 8), "<u4")
    for lane in range(8):
        byte, bit = divmod(skip_bits + lane * width, 8)
        ids[:, lane] = np.ndarray(num_groups, "<u8", padded, byte, width) >> bit & (
            2**width - 1
        )
    return ids.ravel()[:count]


def write_blocks(batches, uri: str, encoder, end_id: int, width: int, block_bytes: int):
    """Tokenize a partition's (doc_id, data) rows into one file, in order. Yield the block index."""
    blocks = split_batches_by_bytes(batches, block_bytes)
    if (first_block := next(blocks, None)) is None:
        return
    name, stream = Folder(uri).create(".tokens")
    index = []
    start = 0
    partition_id = TaskContext.get().partitionId()
    with stream:
        for batch in chain([first_block], blocks):
            ids, offsets = encoder.value.encode(batch["data"], end_id)
            doc_table = np.empty(batch.num_rows, _DOCUMENT_DTYPE)
            doc_table["doc_id"], doc_table["n_tokens"] = batch["doc_id"].fill_null(
                0
            ), np.diff(offsets)
            doc_table["unnamed"] = batch["doc_id"].is_null()
            entry = {
                "part": partition_id,
                "file": name,
                "start": start,
                "n_tokens": len(ids),
            }
            entry |= {"width": width, "offset": stream.tell()}
            stream.write(
                struct.pack(_HEADER_FORMAT, _MAGIC, width, len(doc_table), len(ids))
            )
            stream.write(doc_table.tobytes())
            entry["ids_offset"] = stream.tell()
            stream.write(pack_bits(ids, width))
            index.append(entry | {"length": stream.tell() - entry["offset"]})
            start += len(ids)
    yield pa.RecordBatch.from_pylist(index)


def read_blocks(batches, uri: str):
    """Read the block for each index row, yielding doc_id, start, n_tokens and ids per document."""
    with Folder(uri) as folder:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            block = folder.read(entry["file"], entry["offset"], entry["length"])
            if len(block) != entry["length"] or not block.startswith(_MAGIC):
                raise ValueError(
                    f"no whole block at byte {entry['offset']} of {entry['file']}"
                )
            _, width, num_docs, num_tokens = struct.unpack_from(_HEADER_FORMAT, block)
            doc_table = np.frombuffer(block, _DOCUMENT_DTYPE, num_docs, _HEADER_BYTES)
            ids = unpack_bits(
                block[_HEADER_BYTES + doc_table.nbytes :], width, num_tokens
            )
            offsets = sizes_to_offsets(doc_table["n_tokens"])
            columns = {
                "doc_id": pa.array(
                    doc_table["doc_id"].copy(), mask=doc_table["unnamed"].copy()
                ),
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": binary_array(ids, offsets),
            }
            yield pa.record_batch(columns)


def read_slices(slices: pa.StructArray, uri: str) -> pa.Array:
    """Read `count` ids from position `first` of each block given by file, ids_offset and width."""
    results = []
    with Folder(uri) as folder:
        for file, ids_offset, width, first, count in (
            row.values() for row in slices.to_pylist()
        ):
            byte, bit = divmod(first * width, 8)
            packed = folder.read(
                file, ids_offset + byte, -(-(bit + count * width) // 8)
            )
            results.append(unpack_bits(packed, width, count, bit).tobytes())
    return pa.array(results, pa.binary())
