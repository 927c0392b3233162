"""Vectorised byte-level BPE over text fragments, split at boundaries that no token can span."""

import json
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers import Regex, normalizers

from tallyloom.llm.kernels.arrays import (
    binary_array,
    get_byte_buffers,
    encode_in_chunks,
    list_array,
    sizes_to_offsets,
    offsets_to_parent_indices,
    iter_releasing_memory,
    run_offsets,
    slice_by_size,
)

BLOCK_BYTES = 2**21
_NO_MERGE = np.iinfo(np.int32).max

# The byte-level pre-tokenizer pattern, for text in which each non-ASCII character has been
# replaced by an ASCII placeholder of the same character class.
_PRETOKENIZE_PATTERN = re.compile(
    rb"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9]+|\s+(?!\S)|\s+"
)
_CHAR_CLASS_PLACEHOLDERS = {r"\p{L}": "a", r"\p{N}": "0", r"\s": "\t"}


def _build_placeholder_table() -> np.ndarray:
    """Map code points to ASCII placeholders, using the tokenizers library's Unicode version."""
    non_ascii_chars = "".join(map(chr, [*range(128, 0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, ord("!"), np.uint8)
    table[:128] = np.arange(128)
    for char_class, placeholder in _CHAR_CLASS_PLACEHOLDERS.items():
        matches = normalizers.Replace(Regex(f"[^{char_class}]+"), "").normalize_str(
            non_ascii_chars
        )
        table[[*map(ord, matches)]] = ord(placeholder)
    return table


def _build_char_to_byte_map() -> dict[int, int]:
    """Map vocabulary characters to bytes.

    Vocabulary files store printable bytes as themselves and the rest as code points from 256 up.
    """
    printable = [byte for byte in range(33, 256) if chr(byte).isprintable()]
    non_printable = sorted(set(range(256)) - set(printable))
    return dict(zip(printable, printable)) | dict(enumerate(non_printable, 256))


def _check_supported(spec: dict) -> None:
    pre_tokenizer = spec["pre_tokenizer"] or {}
    model = spec["model"]
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(model.get, options),
        *(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]),
        *(set(t["content"]) & set(" \n") for t in spec["added_tokens"]),
    ]
    if (pre_tokenizer.get("type"), model["type"]) != ("ByteLevel", "BPE") or any(
        unsupported
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


class BytePairCodec:
    """BPE encoder and decoder built from a tokenizer's JSON, without truncation or padding."""

    def __init__(self, description: str):
        spec = json.loads(description)
        _check_supported(spec)
        vocab = spec["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        ids = {
            token.translate(char_to_byte).encode("latin-1"): i
            for token, i in vocab.items()
        }
        self._byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)
        self._joinable = np.zeros((256, 256), bool)
        for first, second in {pair for token in ids for pair in pairwise(token)}:
            self._joinable[first, second] = True

        merges = [
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        ]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges] + [2**63 - 1])
        self._ranks = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._ranks]
        self._merged = np.array([vocab[a + b] for a, b in merges], np.int32)

        self._added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        tokens = {i: token for token, i in ids.items()}
        tokens |= {i: token.encode() for token, i in self._added.items()}
        self._tokens = pa.array(
            [tokens.get(i, b"") for i in range(max(tokens) + 2)], pa.binary()
        )
        self._stand_ins = _build_placeholder_table()

    def encode(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Encode texts to token ids in blocks, merging each distinct fragment once per block."""
        for texts in iter_releasing_memory(batches):
            for rows in slice_by_size(get_byte_buffers(texts)[1], BLOCK_BYTES):
                yield encode_in_chunks(self._encode_block, texts[rows], BLOCK_BYTES)

    def decode(self, batches: Iterable[pa.ListArray]) -> Iterator[pa.Array]:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        for ids in iter_releasing_memory(batches):
            for rows in slice_by_size(ids.offsets.to_numpy(), BLOCK_BYTES):
                yield pa.array(
                    [self._spell(row.values) for row in ids[rows]], pa.string()
                )

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of byte boundaries, including both ends, that no token can span."""
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joinable.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        return is_boundary

    def _spell(self, ids: pa.Array) -> str:
        clamped_ids = np.minimum(
            ids.fill_null(-1).to_numpy().view(np.uint32), len(self._tokens) - 1
        )
        return str(
            get_byte_buffers(self._tokens.take(clamped_ids))[0], "utf-8", "replace"
        )

    def _pieces(self, texts: list[str]) -> tuple[np.ndarray, dict[int, int]]:
        """Pre-tokenize texts; return piece character offsets and added token ids by piece index."""
        sizes, added_ids = [], {}
        for part in (
            part for text in texts for part in self._added_pattern.split(text)
        ):
            if part in self._added:
                added_ids[len(sizes)] = self._added[part]
                sizes.append(len(part))
            else:
                placeholders = self._stand_ins[
                    np.frombuffer(part.encode("utf-32-le"), np.uint32)
                ]
                sizes += map(len, _PRETOKENIZE_PATTERN.findall(placeholders.tobytes()))
        return sizes_to_offsets(sizes), added_ids

    def _encode_block(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = get_byte_buffers(texts)
        piece_offsets, added_ids = self._pieces(texts.cast(pa.string()).to_pylist())
        piece_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))[
            piece_offsets
        ]
        is_boundary = self.forced_cuts(data)
        for piece in added_ids:
            is_boundary[piece_offsets[piece] : piece_offsets[piece + 1]] = False
        is_boundary[piece_offsets] = True
        starts = np.flatnonzero(is_boundary)

        fragments = binary_array(data, starts).dictionary_encode()
        dict_indices = fragments.indices.to_numpy().copy()
        added_positions = np.searchsorted(starts, piece_offsets[list(added_ids)])
        dict_indices[added_positions] = len(fragments.dictionary) + np.arange(
            len(added_ids)
        )
        added_encodings = pa.array(
            [[token] for token in added_ids.values()], pa.list_(pa.int32())
        )
        encoded = pa.concat_arrays(
            [self._merge(fragments.dictionary), added_encodings]
        ).take(dict_indices)
        return list_array(
            encoded.values, encoded.offsets.take(starts.searchsorted(text_offsets))
        )

    def _merge(self, fragments: pa.Array) -> pa.ListArray:
        """Apply each fragment's lowest-rank merge, across all fragments, until no merges remain."""
        data, offsets = get_byte_buffers(fragments)
        ids = self._byte_ids[data]
        fragment_indices = offsets_to_parent_indices(offsets)
        ranks = np.full(len(ids), _NO_MERGE, np.int32)
        active = stale = np.arange(len(ids))
        while len(active):
            ranks[active[stale]] = _NO_MERGE
            stale = stale[(stale >= 0) & (stale < len(active) - 1)]
            left, right = active[stale], active[stale + 1]
            pairs = ids[left].astype(np.int64) << 32 | ids[right]
            pair_indices = np.searchsorted(self._pairs, pairs)
            can_merge = (self._pairs[pair_indices] == pairs) & (
                fragment_indices[left] == fragment_indices[right]
            )
            ranks[left[can_merge]] = self._ranks[pair_indices[can_merge]]

            runs = run_offsets(fragment_indices[active])
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks[active], runs[:-1]), np.diff(runs)
            )
            active = active[min_ranks < _NO_MERGE]
            min_ranks = min_ranks[min_ranks < _NO_MERGE]
            to_merge = np.flatnonzero(ranks[active] == min_ranks)
            # Pairs overlap in a run of identical tokens, so merge every other pair from the left.
            overlap_runs = run_offsets(to_merge - np.arange(len(to_merge)))
            to_merge = to_merge[
                (
                    np.arange(len(to_merge))
                    - overlap_runs[offsets_to_parent_indices(overlap_runs)]
                )
                % 2
                == 0
            ]
            ids[active[to_merge]], ids[active[to_merge + 1]] = (
                self._merged[min_ranks[to_merge]],
                -1,
            )
            active = np.delete(active, to_merge + 1)
            to_merge -= np.arange(len(to_merge))
            stale = np.concatenate([to_merge - 1, to_merge])
        return list_array(ids[ids >= 0], sizes_to_offsets(ids >= 0)[offsets])
