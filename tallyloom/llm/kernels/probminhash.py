"""Weighted word shingling, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020).
"""

import re
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tallyloom.llm.kernels.arrays import (
    binary_array,
    split_batches_by_bytes,
    get_byte_buffers,
    split_batches_by_key,
    sizes_to_offsets,
    offsets_to_parent_indices,
    slice_by_size,
)
from tallyloom.llm.kernels.hashing import GOLDEN_RATIO_64, mix64

BLOCK_BYTES = 2**18
# Maximum number of documents whose signatures are computed at once.
BLOCK_DOCUMENTS = 256
# Maximum columns per matrix multiplication, and the tolerance for its rounding error.
PRODUCT_COLUMNS = 1024
BOUND_TOLERANCE = 1e-3

_WORD_PATTERN = re.compile(rb"\S+")


class ShingleProfile(NamedTuple):
    """A text's distinct shingles as sorted 64-bit hashes, with their occurrence counts."""

    shingles: np.ndarray
    weights: np.ndarray


def build_shingle_profile(text: bytes, words: int) -> ShingleProfile:
    """Hash and count shingles of `words` words. Shorter or empty texts produce a single shingle."""
    # Tokenize long texts lazily to avoid holding all their words in memory.
    tokens = (
        text.split()
        if len(text) < BLOCK_BYTES
        else map(itemgetter(0), _WORD_PATTERN.finditer(text))
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64)
    num_shingles = max(len(hashes) - words + 1, 1)
    shingles = np.resize(hashes, num_shingles)
    for shift in range(1, min(words, len(hashes))):
        shingles = shingles * GOLDEN_RATIO_64 + hashes[shift : shift + num_shingles]
    return ShingleProfile(*np.unique(shingles, return_counts=True))


def compute_signatures(profiles: list[ShingleProfile], registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature for each profile, with one byte per register.

    Each shingle seeds a Poisson process whose rate is its weight and whose arrivals are assigned
    to random registers. A register stores one hash byte from its earliest arrival, so two profiles
    match in a register with probability equal to their probability Jaccard similarity. Sampling
    stops for a shingle once it can no longer update any register of its profile.
    """
    profile_indices = offsets_to_parent_indices(
        sizes_to_offsets([len(p.shingles) for p in profiles])
    )
    seeds = mix64(np.concatenate([p.shingles for p in profiles]))
    weights = np.concatenate([p.weights for p in profiles])
    last_times = np.zeros(len(seeds))
    min_times = np.full(len(profiles) * registers, np.inf)
    signatures = np.zeros(len(min_times), np.uint8)
    num_draws = 0
    while len(seeds):
        # Shingles that remain active belong to short texts, so sample more arrivals on each pass.
        steps = np.arange(
            num_draws + 1, num_draws + num_draws // 2 + 2, dtype=np.uint64
        )
        bits = mix64(seeds + steps[:, None] * GOLDEN_RATIO_64)
        intervals = -np.log(((bits >> 32) + 0.5) / 2**32) / weights
        intervals[0] += last_times
        times = np.cumsum(intervals, axis=0)
        register_indices = profile_indices * registers + (
            (bits >> 8 & 0xFFFFFF) * registers >> 24
        ).astype(np.int64)
        np.minimum.at(min_times, register_indices.ravel(), times.ravel())
        is_earliest = times == min_times[register_indices]
        signatures[register_indices[is_earliest]] = bits[is_earliest]
        active = np.flatnonzero(
            times[-1] < min_times.reshape(-1, registers).max(axis=1)[profile_indices]
        )
        seeds, weights, profile_indices, last_times = (
            a[active] for a in (seeds, weights, profile_indices, times[-1])
        )
        num_draws += len(steps)
    return signatures.reshape(-1, registers)


def probability_jaccard(left: ShingleProfile, right: ShingleProfile) -> float:
    """Compute the exact probability Jaccard similarity of two profiles.

    This is the sum, over shared shingles d, of 1 / sum over all e of max(x_e / x_d, y_e / y_d).
    It equals the Jaccard similarity when no shingle is repeated. Sorting the shared shingles by
    x / y determines which term is larger, so the inner sums reduce to cumulative sums.
    """
    _, i, j = np.intersect1d(left.shingles, right.shingles, True, return_indices=True)
    order = np.argsort(left.weights[i] / right.weights[j])
    x = left.weights[i[order]]
    y = right.weights[j[order]]
    x_suffix_sums = left.weights.sum() - np.cumsum(x)
    y_prefix_sums = right.weights.sum() - y.sum() + np.cumsum(y)
    return round(float(np.sum(1 / (x_suffix_sums / x + y_prefix_sums / y))), 12)


def sketch(batches, words: int, registers: int):
    """Map (key, data) batches to key, `bytes`, a 128-bit profile `digest` and `signature`."""
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            rows = batch[start : start + BLOCK_DOCUMENTS]
            profiles = [
                build_shingle_profile(text, words) for text in rows["data"].to_pylist()
            ]
            digests = [
                xxhash.xxh3_128_digest(b"".join(profile)) for profile in profiles
            ]
            offsets = np.arange(len(profiles) + 1) * registers
            signatures = binary_array(compute_signatures(profiles, registers), offsets)
            columns = {
                "key": rows["key"],
                "bytes": np.diff(get_byte_buffers(rows["data"])[1]),
            }
            yield pa.record_batch(
                {**columns, "digest": digests, "signature": signatures}
            )


def list_shingles(batches, words: int):
    """Explode (node, label, data) into node, label, `shingle` and `mass` (normalized weight)."""
    for batch in split_batches_by_bytes(batches, BLOCK_BYTES):
        profiles = [
            build_shingle_profile(text, words) for text in batch["data"].to_pylist()
        ]
        profile_indices = offsets_to_parent_indices(
            sizes_to_offsets([len(p.shingles) for p in profiles])
        )
        columns = {
            name: batch[name].take(profile_indices) for name in ("node", "label")
        }
        columns["shingle"] = np.concatenate([p.shingles for p in profiles]).view(
            np.int64
        )
        columns["mass"] = np.concatenate(
            [p.weights / p.weights.sum() for p in profiles]
        )
        yield pa.record_batch(columns)


def estimate_similarities(left: pa.Array, right: pa.Array, registers: int) -> pa.Array:
    """Estimate the similarity of each signature pair as the fraction of matching registers."""
    matches = get_byte_buffers(left)[0] == get_byte_buffers(right)[0]
    return pa.array(matches.reshape(-1, registers).mean(axis=1))


def compute_exact_similarities(left: pa.Array, right: pa.Array, words: int) -> pa.Array:
    """Compute the exact probability Jaccard similarity of each pair of texts."""
    similarities = []
    for row_slice in slice_by_size(
        get_byte_buffers(left)[1] + get_byte_buffers(right)[1], BLOCK_BYTES
    ):
        pairs = list(zip(left[row_slice].to_pylist(), right[row_slice].to_pylist()))
        profiles = {
            text: build_shingle_profile(text, words)
            for text in {t for pair in pairs for t in pair}
        }
        similarities += [
            probability_jaccard(profiles[a], profiles[b]) for a, b in pairs
        ]
    return pa.array(similarities, pa.float64())


def _shared_weight_fractions(profiles: list[ShingleProfile]) -> np.ndarray:
    """Return, for each pair (i, j), the fraction of profile i's weight on shingles also in j."""
    profile_indices = offsets_to_parent_indices(
        sizes_to_offsets([len(p.shingles) for p in profiles])
    )
    masses = np.concatenate([p.weights / p.weights.sum() for p in profiles])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate([p.shingles for p in profiles]),
        return_inverse=True,
        return_counts=True,
    )
    # Merge shingles that occur in the same profiles (e.g. a shared passage) into one column.
    profile_set_hashes = np.zeros(len(doc_freqs), np.uint64)
    np.add.at(
        profile_set_hashes,
        shingle_ids,
        mix64(profile_indices.astype(np.uint64) + GOLDEN_RATIO_64),
    )
    is_shared = doc_freqs[shingle_ids] > 1
    unique_hashes, columns = np.unique(
        profile_set_hashes[shingle_ids[is_shared]], return_inverse=True
    )
    profile_indices = profile_indices[is_shared]
    masses = masses[is_shared].astype(np.float32)

    fractions = np.zeros((len(profiles), len(profiles)), np.float32)
    for start in range(0, len(unique_hashes), PRODUCT_COLUMNS):
        chunk = np.zeros(
            (len(profiles), min(PRODUCT_COLUMNS, len(unique_hashes) - start)),
            np.float32,
        )
        in_chunk = (columns >= start) & (columns < start + PRODUCT_COLUMNS)
        np.add.at(
            chunk,
            (profile_indices[in_chunk], columns[in_chunk] - start),
            masses[in_chunk],
        )
        fractions += chunk @ np.sign(chunk).T
    return fractions


def find_spanning_edges(
    profiles: list[ShingleProfile], labels: np.ndarray, threshold: float
):
    """Yield profile index pairs that meet `threshold` and form a spanning forest over the labels.

    Merging all shared shingles into one gives an upper bound on the similarity of
    1 / (1/a + 1/b - 1), where a and b are the shared weight fractions. Pairs whose bound is below
    the threshold are pruned without an exact comparison.
    """
    fractions = _shared_weight_fractions(profiles)
    labels = labels.copy()
    for i, profile in enumerate(profiles):
        a, b = fractions[i, :i], fractions[:i, i]
        candidates = np.flatnonzero(
            a * b > (threshold - BOUND_TOLERANCE) * (a + b - a * b)
        )
        while len(candidates := candidates[labels[candidates] != labels[i]]):
            j, candidates = candidates[0], candidates[1:]
            if probability_jaccard(profile, profiles[j]) >= threshold:
                labels[labels == labels[j]] = labels[i]
                yield i, j


def link_blocks(batches, words: int, threshold: float):
    """Yield spanning edges (src, dst) from (block, node, label, data) batches sorted by block."""
    for _, group in groupby(split_batches_by_key(batches, "block"), itemgetter(0)):
        block = pa.Table.from_batches([batch for _, batch in group])
        profiles = [
            build_shingle_profile(text, words) for text in block["data"].to_pylist()
        ]
        if edges := list(
            find_spanning_edges(profiles, block["label"].to_numpy(), threshold)
        ):
            src, dst = block["node"].to_numpy()[np.array(edges).T]
            yield pa.record_batch({"src": src, "dst": dst})
