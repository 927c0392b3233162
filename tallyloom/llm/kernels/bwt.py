"""Build multi-string Burrows-Wheeler transforms (BWTs) and merge them by interleave refinement.

See Holt and McMillan, "Merging of multi-string BWTs with applications" (2014), and Egidi and
Manzini, "Lightweight BWT and LCP merging via the Gap algorithm" (2017).

Every string ends in a sentinel that sorts before all bytes and never matches. A BWT has one *row*
per suffix, in sorted order, containing the byte that precedes the suffix. Rows for whole strings
have no preceding byte and are listed in `heads`.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallyloom.llm.kernels.arrays import (
    split_batches_by_bytes,
    get_byte_buffers,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)

# Two ranks and a position are packed into one 64-bit sort key, limiting a shard to 2**21 rows.
_RANK_BITS = 21
SHARD_BYTES = 2**19


class ShardBWT(NamedTuple):
    """The Burrows-Wheeler transform of one shard."""

    symbols: np.ndarray
    heads: np.ndarray


def _suffix_ranks(text: np.ndarray) -> np.ndarray:
    """Compute the rank of each suffix by prefix doubling. Symbols must be between 1 and 511."""
    size, depth = len(text), 4
    padded = np.concatenate([text, np.zeros(depth, np.int64)])
    keys = sum(padded[i : i + size] << 9 * (depth - 1 - i) for i in range(depth))
    ranks = np.zeros(size + 1, np.int64)
    tied = np.arange(size)
    positions = np.arange(1, size + 1)
    while len(tied):
        sorted_keys = np.sort(keys << _RANK_BITS | tied)
        tied = sorted_keys & (2**_RANK_BITS - 1)
        group_offsets = run_offsets(sorted_keys >> _RANK_BITS)
        sizes = np.diff(group_offsets)
        ranks[tied] = np.repeat(positions[group_offsets[:-1]], sizes)
        unresolved = np.flatnonzero(np.repeat(sizes > 1, sizes))
        tied = tied[unresolved]
        positions = positions[unresolved]
        keys = ranks[tied] << _RANK_BITS | ranks[np.minimum(tied + depth, size)]
        depth *= 2
    return ranks[:-1] - 1


def build_bwt(data: np.ndarray, offsets: np.ndarray) -> ShardBWT:
    """Build the BWT of one shard's strings. This is the only step that sorts suffixes."""
    text = np.insert(data.astype(np.int64) + 2, offsets[1:], 1)
    if len(text) >= 2**_RANK_BITS:
        raise ValueError(
            f"a shard holds fewer than {2**_RANK_BITS} bytes, not {len(text)}"
        )
    rows = _suffix_ranks(text)
    symbols = np.empty(len(text), np.uint8)
    symbols[rows] = np.roll(text, 1) - 2
    return ShardBWT(symbols, rows[offsets[:-1] + np.arange(len(offsets) - 1)])


class BWTInterleave:
    """The interleaving of rows from several shard BWTs in their merged BWT.

    Rows are numbered consecutively across shards. After `refine(depth)`, rows whose suffixes share
    their first `depth` bytes form a block, `block[row]` is the start of the row's block in merged
    order, and `lcp[position]` is the length of the longest common prefix (LCP) of that suffix and
    the previous one, capped at `depth`.
    """

    def __init__(self, shards: Sequence[ShardBWT]):
        shard_offsets = sizes_to_offsets([len(shard.symbols) for shard in shards])
        self._symbols = np.concatenate([shard.symbols for shard in shards])
        self._heads = np.concatenate(
            [base + shard.heads for base, shard in zip(shard_offsets, shards)]
        )
        # The LF mapping (row of the suffix one byte longer, or -1) and each suffix's first symbol.
        self._longer = np.empty(shard_offsets[-1], np.int32)
        self._initials = np.empty(shard_offsets[-1], np.int16)
        for base, shard in zip(shard_offsets, shards):
            symbols = shard.symbols.astype(np.int16)
            symbols[shard.heads] = -1
            order = np.argsort(symbols, kind="stable")
            self._longer[base + order] = np.arange(base, base + len(order))
            self._initials[base : base + len(order)] = symbols[order]
        self._longer[self._heads] = -1
        self.block, self.lcp, self._block_start = np.zeros(
            (3, shard_offsets[-1]), np.int32
        )

    def refine(self, depth: int) -> None:
        """Order rows by their first `depth` bytes, extending the prefix by one byte per pass."""
        self.lcp[:] = depth
        # During refinement, a block is identified by its last position. A suffix that ends sorts
        # first, so it splits off on its own and the many longer suffixes need no relabelling.
        rows, blocks = self._split_by_initial()
        for shared in range(1, depth):
            if not len(rows):
                break
            rows, blocks = self._split_again(rows, blocks, shared)
        self.block = self._block_start[self.block]

    def rows_of(self, counts: np.ndarray) -> np.ndarray:
        """Return the rows of the `counts[i]` longest suffixes of each string i, in text order."""
        inverse_lf = np.empty(len(self._longer) + 1, np.int32)
        inverse_lf[self._longer] = np.arange(len(self._longer))
        longest_first = np.argsort(-counts)
        rows = self._heads[longest_first]
        starts = sizes_to_offsets(counts)[longest_first]
        suffix_rows = np.empty(counts.sum(), np.int32)
        active_counts = np.searchsorted(
            -counts[longest_first], -np.arange(counts.max())
        )
        for step, count in enumerate(active_counts.tolist()):
            suffix_rows[starts[:count] + step] = rows[:count]
            rows = inverse_lf.take(rows[:count])
        return suffix_rows

    def _split_by_initial(self) -> tuple[np.ndarray, np.ndarray]:
        rows = np.argsort(self._initials, kind="stable")
        offsets = np.union1d(
            run_offsets(self._initials[rows]), np.arange(len(self._heads))
        )
        self.block[rows] = blocks = np.repeat(
            offsets[1:].astype(np.int32) - 1, np.diff(offsets)
        )
        self._block_start[offsets[1:] - 1] = offsets[:-1]
        self.lcp[offsets[:-1]] = 0
        return rows, blocks

    def _split_again(self, rows: np.ndarray, blocks: np.ndarray, shared: int) -> tuple:
        """Run one pass over the rows last reassigned; return newly reassigned rows and blocks.

        Stably sorting the input rows, given in merged order, by BWT symbol yields the suffixes one
        byte longer in refined order. These move to the start of their old block, so no other row
        has to move.
        """
        lf_rows = self._longer.take(rows)
        order = np.argsort(self._symbols.take(rows), kind="stable")
        order = order[lf_rows.take(order) >= 0]
        rows = lf_rows.take(order)
        successors = blocks.take(order)
        old_blocks = self.block.take(rows)
        offsets = run_offsets(old_blocks, successors)
        old_blocks = old_blocks[offsets[:-1]]
        sizes = np.diff(offsets)
        parent_offsets = run_offsets(old_blocks)
        relative_ends = offsets[1:] - np.repeat(
            offsets[parent_offsets[:-1]], np.diff(parent_offsets)
        )
        new_blocks = (self._block_start[old_blocks] + relative_ends - 1).astype(
            np.int32
        )
        self._block_start[old_blocks[parent_offsets[:-1]]] = (
            new_blocks[parent_offsets[1:] - 1] + 1
        )
        self._block_start[new_blocks] = new_blocks - sizes + 1
        is_new = new_blocks != old_blocks
        rows = rows[np.repeat(is_new, sizes)]
        blocks = np.repeat(new_blocks, sizes * is_new)
        self.block.put(rows, blocks)
        self.lcp[new_blocks[is_new] + 1] = shared
        return rows, blocks


def transform_shard(segments: pa.Table) -> pa.Table:
    """Group segments into shards and build the BWT of each.

    Input columns: bucket, key, data, copies, starts.
    Output columns: bucket, symbols, strings (a list of per-string metadata).
    """
    shards = []
    for batch in split_batches_by_bytes(segments.to_batches(), SHARD_BYTES):
        data, offsets = get_byte_buffers(batch["data"])
        symbols, heads = build_bwt(data, offsets)
        metadata = batch.select(["key", "copies", "starts"])
        strings = pa.StructArray.from_arrays(
            [*metadata.columns, pa.array(np.diff(offsets)), pa.array(heads)],
            [*metadata.column_names, "size", "head"],
        )
        shard = {
            "bucket": batch["bucket"][:1],
            "symbols": [symbols.tobytes()],
            "strings": list_array(strings, np.array([0, len(strings)])),
        }
        shards.append(pa.table(shard))
    return pa.concat_tables(shards)


def merge_shards(shards: pa.Table, windows: Sequence[int]) -> pa.Table:
    """Merge a bucket's BWTs and return repeated ranges (key, window, start, stop) per window size.

    Consecutive merged positions sharing a prefix of `window` bytes form an LCP interval. A window
    is repeated if `copies` sums to at least two over the rows in its interval. Only the first
    `starts` rows of each string are counted, since later ones may overlap the next segment.
    """
    strings_by_shard = shards["strings"].combine_chunks()
    merged = BWTInterleave(
        [
            ShardBWT(
                np.frombuffer(symbols, np.uint8),
                strings.values.field("head").to_numpy(),
            )
            for symbols, strings in zip(shards["symbols"].to_pylist(), strings_by_shard)
        ]
    )
    merged.refine(max(windows))

    strings = strings_by_shard.flatten()
    counts = strings.field("starts").to_numpy()
    offsets = sizes_to_offsets(counts)
    string_indices = offsets_to_parent_indices(offsets)
    blocks = merged.block[merged.rows_of(counts)]
    copies = strings.field("copies").to_numpy()[string_indices]
    suffix_lengths = (offsets[:-1] + strings.field("size").to_numpy())[
        string_indices
    ] - np.arange(len(string_indices))

    def find_repeated_ranges(window: int) -> pa.Table:
        intervals = np.cumsum(merged.lcp < window)[blocks]
        is_repeated = (np.bincount(intervals, copies) > 1)[intervals] & (
            suffix_lengths >= window
        )
        runs = run_offsets(string_indices, is_repeated)
        starts = runs[:-1][is_repeated[runs[:-1]]]
        stops = runs[1:][is_repeated[runs[:-1]]]
        string_starts = offsets[string_indices[starts]]
        ranges = {
            "key": strings.field("key").take(string_indices[starts]),
            "window": np.full(len(starts), window, np.int32),
            "start": starts - string_starts,
            "stop": stops - string_starts + window - 1,
        }
        return pa.table(ranges)

    return pa.concat_tables(map(find_repeated_ranges, windows))
