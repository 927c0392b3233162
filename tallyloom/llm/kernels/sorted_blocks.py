"""Block-compressed storage for sorted lines, with a sparse index for range lookups.

Each line is a key and a value separated by a space. A *part* consists of a data file with one gzip
member per block, and an index file (`directory`) with each block's first key, offset and length.
"""

import gzip
from bisect import bisect_left, bisect_right
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa

from tallyloom.llm.kernels.arrays import split_batches_by_key
from tallyloom.llm.kernels.files import Folder

_MAX_BUFFERED_LINES = 10_000


def _key(line: str) -> str:
    return line[: line.index(" ")]


def write_part(batches, uri: str, block_lines: int):
    """Write a task's sorted `line` values as one part and yield its key range and file names."""
    lines = chain.from_iterable(batch["line"].to_pylist() for batch in batches)
    if not (block := list(islice(lines, block_lines))):
        return
    folder = Folder(uri)
    index_entries = []
    part = {"first": _key(block[0])}
    part["blocks"], stream = folder.create(".cdxj.gz")
    with stream:
        while block:
            compressed = gzip.compress(
                "".join(f"{line}\n" for line in block).encode(), 6, mtime=0
            )
            index_entries.append(
                f"{_key(block[0])} {stream.tell()} {stream.write(compressed)}\n"
            )
            part["last"], block = _key(block[-1]), list(islice(lines, block_lines))
    part["directory"], stream = folder.create(".idx")
    with stream:
        stream.write("".join(index_entries).encode())
    yield pa.RecordBatch.from_pylist([part]).select(
        ["first", "last", "blocks", "directory"]
    )


def route_ranges(batches, parts: list[dict]):
    """Emit each (`low`, `high`) range once for every `part` whose key range overlaps it."""
    first_keys = [part["first"] for part in parts]
    last_keys = [part["last"] for part in parts]
    for batch in batches:
        routed = [
            {"part": part_id, **row}
            for row in batch.to_pylist()
            for part_id in range(
                bisect_left(last_keys, row["low"]),
                bisect_right(first_keys, row["high"]),
            )
        ]
        if routed:
            yield pa.RecordBatch.from_pylist(routed)


class PartReader:
    """Reads key ranges from a part using its sparse index, caching the most recently read block."""

    def __init__(self, folder: Folder, data_file: str, index_file: str):
        index_entries = [
            line.split(" ")
            for line in folder.read(index_file).decode().split("\n")[:-1]
        ]
        self._firsts = [first_key for first_key, _, _ in index_entries]
        self._places = [
            (data_file, int(offset), int(length)) for _, offset, length in index_entries
        ]
        self._folder = folder
        self._number = None
        self._lines = []

    def between(self, low: str, high: str):
        """Yield lines with keys in [`low`, `high`], reading only blocks that may contain them."""
        # Start one block early: the preceding block may end with keys in the range.
        start_block = max(bisect_left(self._firsts, low) - 1, 0)
        for block_id in range(start_block, bisect_right(self._firsts, high)):
            if block_id != self._number:
                block = gzip.decompress(self._folder.read(*self._places[block_id]))
                self._number, self._lines = block_id, block.decode().split("\n")[:-1]
            start_line = bisect_left(self._lines, low, key=_key)
            yield from self._lines[
                start_line : bisect_right(self._lines, high, start_line, key=_key)
            ]


def search_parts(batches, uri: str, parts: list[dict]):
    """Yield batches of each `line` in the given ranges. Input must be sorted by part, low, high."""
    with Folder(uri) as folder:
        for part_id, group in groupby(
            split_batches_by_key(batches, "part"), itemgetter(0)
        ):
            reader = PartReader(
                folder, parts[part_id]["blocks"], parts[part_id]["directory"]
            )
            ranges = (row for _, batch in group for row in batch.to_pylist())
            matches = chain.from_iterable(
                reader.between(row["low"], row["high"]) for row in ranges
            )
            while lines := list(islice(matches, _MAX_BUFFERED_LINES)):
                yield pa.record_batch({"line": lines})
