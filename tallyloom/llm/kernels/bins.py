"""Kernels for splitting documents into pieces and bin packing each group of pieces."""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable
from heapq import heappop, heappush
from itertools import combinations_with_replacement
from random import Random

import numpy as np
import pyarrow as pa

from tallyloom.llm.kernels.arrays import (
    binary_array,
    split_batches_by_bytes,
    sizes_to_offsets,
    offsets_to_parent_indices,
)
from tallyloom.llm.kernels.word_memo import BLOCK_BYTES

Bin = list[int]


def cut_pieces(batches, encoder, end_id: int, capacity: int):
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Input columns: doc_id, data. Output columns: doc_id, piece, start, length, ids.
    """
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        ids, offsets = encoder.value.encode(batch["data"], end_id)
        doc_piece_offsets = sizes_to_offsets(-(-np.diff(offsets) // capacity))
        doc_indices = offsets_to_parent_indices(doc_piece_offsets)
        piece_indices = np.arange(len(doc_indices)) - doc_piece_offsets[doc_indices]
        splits = np.append(offsets[doc_indices] + piece_indices * capacity, len(ids))
        pieces = {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * capacity,
            "length": np.diff(splits),
            "ids": binary_array(ids, splits),
        }
        yield pa.record_batch(pieces)


def best_fit(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, in order, to the fullest bin with enough remaining capacity."""
    bins = []
    bins_by_gap = defaultdict(list)
    gaps = []
    for length in lengths:
        gap_index = bisect_left(gaps, length)
        if gap_index == len(gaps):
            gap, target_bin = capacity, []
            bins.append(target_bin)
        else:
            gap = gaps[gap_index]
            target_bin = bins_by_gap[gaps[gap_index]].pop()
            if not bins_by_gap[gap]:
                del gaps[gap_index]
        target_bin.append(length)
        if not bins_by_gap[gap - length]:
            insort(gaps, gap - length)
        bins_by_gap[gap - length].append(target_bin)
    return bins


def _swap_candidates(lengths: Bin) -> list[tuple[int, ...]]:
    """Return every distinct combination of one or two lengths that a bin can swap out."""
    distinct = sorted(set(lengths))
    pairs = combinations_with_replacement(distinct, 2)
    return [
        *zip(distinct),
        *((a, b) for a, b in pairs if a != b or lengths.count(a) > 1),
    ]


class _DonorIndex:
    """Swap candidates from donor bins, indexed by piece count and total length."""

    def __init__(self, bins: list[Bin]):
        self._fills = [None] * len(bins)
        self._heaps = defaultdict(list)
        # Bit t of entry n is set if some bin may have a candidate of n pieces with total length t.
        self._totals = {1: 0, 2: 0}
        for bin_id, lengths in enumerate(bins):
            self.enter(bin_id, lengths)

    def enter(self, bin_id: int, lengths: Bin) -> None:
        """Index a bin's candidates. A donor's load only decreases, so it reveals stale entries."""
        self._fills[bin_id] = load = sum(lengths)
        for candidate in _swap_candidates(lengths):
            heappush(
                self._heaps[len(candidate), sum(candidate)], (load, bin_id, candidate)
            )
            self._totals[len(candidate)] |= 1 << sum(candidate)

    def withdraw(self, bin_id: int) -> None:
        """Invalidate a bin's swap candidates."""
        self._fills[bin_id] = None

    def largest(self, num_pieces: int, lower: int, upper: int) -> tuple | None:
        """Return (load, bin id, candidate) for the largest total in (lower, upper], or None.

        Ties go to the least loaded bin.
        """
        while (
            total := (self._totals[num_pieces] & ((2 << upper) - 1)).bit_length() - 1
        ) > lower:
            heap = self._heaps[num_pieces, total]
            while heap and self._fills[heap[0][1]] != heap[0][0]:
                heappop(heap)
            if heap:
                return heap[0]
            self._totals[num_pieces] ^= 1 << total
        return None


def _find_best_swap(lengths: Bin, gap: int, donors: _DonorIndex) -> tuple | None:
    """Return (gain, donor id, outgoing, incoming) for the swap that best fills a bin, or None."""
    best = None
    for outgoing in [(), *_swap_candidates(lengths)]:
        for num_pieces in (1, 2) if len(outgoing) < 2 else (1,):
            gain = best[0] if best else 0
            if match := donors.largest(
                num_pieces, sum(outgoing) + gain, sum(outgoing) + gap
            ):
                _, donor_id, incoming = match
                best = sum(incoming) - sum(outgoing), donor_id, outgoing, incoming
    return best


def _run_swap_pass(bins: list[Bin], capacity: int) -> bool:
    """Fill underfull bins, fullest first, from less loaded bins. Return whether any changed."""
    underfull = sorted(
        (b for b in bins if 0 < sum(b) < capacity), key=sum, reverse=True
    )
    donors, changed = _DonorIndex(underfull), False
    for bin_id, lengths in enumerate(underfull):
        donors.withdraw(bin_id)
        while lengths and (
            swap := _find_best_swap(lengths, capacity - sum(lengths), donors)
        ):
            _, donor_id, outgoing, incoming = swap
            donor = underfull[donor_id]
            for source, target, moved in (
                (lengths, donor, outgoing),
                (donor, lengths, incoming),
            ):
                for length in moved:
                    source.remove(length)
                    target.append(length)
            donors.enter(donor_id, donor)
            changed = True
    return changed


def improve_packing(bins: list[Bin], capacity: int) -> list[Bin]:
    """Run a local search with moves and one-for-one or two-for-one swaps between underfull bins.

    Each step moves tokens from a less loaded bin to a fuller one. This increases the sum of squared
    loads, guaranteeing termination, and concentrates free capacity in the least loaded bins until
    they are empty.
    """
    bins = [list(lengths) for lengths in bins]
    min_bins = -(-sum(map(sum, bins)) // capacity)
    while len(bins) > min_bins and _run_swap_pass(bins, capacity):
        bins = [lengths for lengths in bins if lengths]
    return bins


def minimise_bins(lengths: list[int], capacity: int) -> list[Bin]:
    """Run local search from best-fit decreasing and shuffled best-fit; return the better packing.

    Decreasing order works best when short pieces can fill gaps, and shuffling when there are few.
    """
    decreasing = sorted(lengths, reverse=True)
    orders = decreasing, Random(0).sample(decreasing, len(lengths))
    return min(
        (improve_packing(best_fit(order, capacity), capacity) for order in orders),
        key=len,
    )


def pack_group(pieces: pa.Table, capacity: int) -> pa.Table:
    """Assign each piece in a group to a bin and an offset within that bin.

    Input columns: group, rank, serial, length. Output columns: group, serial, bin, offset.
    """
    pieces = pieces.sort_by([("length", "ascending"), ("rank", "ascending")])
    bins = minimise_bins(pieces["length"].to_pylist(), capacity)
    lengths = np.concatenate(bins)
    bin_offsets = sizes_to_offsets([len(b) for b in bins])
    bin_ids = offsets_to_parent_indices(bin_offsets)
    starts = sizes_to_offsets(lengths)
    order = np.argsort(lengths, kind="stable")
    assignments = {
        "bin": bin_ids[order],
        "offset": (starts[:-1] - starts[bin_offsets[bin_ids]])[order],
    }
    return pa.table(
        {"group": pieces["group"], "serial": pieces["serial"], **assignments}
    )
