"""Encode text with the tokenizers library, caching token IDs per word."""

import json
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyloom.llm.kernels.arrays import (
    binary_array,
    get_byte_buffers,
    encode_in_chunks,
    list_array,
    sizes_to_offsets,
)

BLOCK_BYTES = 2**22
# Per-worker size limit for the cache of words and their token IDs.
MAX_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 256
# A space followed only by visible ASCII or two-byte UTF-8 characters.
_PLAIN_WORD = r"\A (?:[!-~]|[\xC3-\xDF][\x80-\xBF])+\z"
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Split pattern used by tokenizers with end-of-word markers.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Tokenizer steps that process a word independently of context. The first two split text into words.
_SPLITTING_STEPS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_SPLITTING_STEPS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {"type": "NFC"},
)


def _supports_per_word_encoding(config: dict) -> bool:
    """Return whether splitting text at `_find_word_boundaries` is known to preserve token IDs."""
    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        steps += config[stage].get(steps_key, [config[stage]]) if config[stage] else []

    def match_steps(templates):
        return [
            any(template.items() <= step.items() for template in templates)
            for step in steps
        ]

    added_tokens_supported = not any(
        t["single_word"]
        or t["lstrip"]
        or t["rstrip"]
        or set(t["content"]) & set(" \n.,")
        for t in config["added_tokens"]
    )
    return (
        added_tokens_supported
        and all(match_steps(_LOCAL_STEPS))
        and any(match_steps(_SPLITTING_STEPS))
    )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word boundaries in UTF-8 bytes.

    A boundary is a space or newline after a visible character, or a period or comma after a
    lowercase ASCII letter. The lookbehind is two bytes, so boundaries are only detected after ASCII
    and characters from U+00C0 to U+07FF.
    """
    prev2 = data[:-2]
    prev = data[1:-1]
    current = data[2:]
    after_visible = ((prev > 0x20) & (prev < 0x7F)) | (
        (prev2 >= 0xC3) & (prev2 <= 0xDF)
    )
    after_letter = (prev >= ord("a")) & (prev <= ord("z"))
    is_space = (current == ord(" ")) | (current == ord("\n"))
    is_punct = (current == ord(".")) | (current == ord(","))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[2:-1] = (after_visible & is_space) | (after_letter & is_punct)
    return is_boundary


def _decode_texts(texts: pa.Array) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]


class CachingTokenizer:
    """A tokenizer with a per-word cache. Unsupported configs fall back to encoding whole texts."""

    def __init__(self, description: str):
        self._tokenizer = Tokenizer.from_str(description)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _supports_per_word_encoding(json.loads(description))
        self._memo = pa.schema(
            {"word": pa.binary(), "ids": _TOKEN_IDS_TYPE}
        ).empty_table()
        self.id_limit = max(self._tokenizer.get_vocab().values()) + 1

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending `end_id` to each. Return flat IDs and per-text offsets."""
        if self._by_word:
            id_lists = encode_in_chunks(self._by_words, texts, BLOCK_BYTES)
        else:
            id_lists = self._ask(texts.cast(pa.binary()))
        offsets = id_lists.offsets.to_numpy()
        ids = np.insert(id_lists.values.to_numpy(), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _by_words(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = get_byte_buffers(texts)
        is_boundary = _find_word_boundaries(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        encoded = self._ids_of(words.dictionary).take(words.indices)
        return list_array(
            encoded.values, encoded.offsets.take(word_offsets.searchsorted(offsets))
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        word_indices = pc.index_in(self._memo["word"], words)
        hits = word_indices.drop_null().to_numpy()
        cached_ids = self._memo["ids"].filter(word_indices.is_valid())
        misses = np.delete(np.arange(len(words)), hits)
        is_plain = pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
            False
        )
        plain_misses = misses[is_plain]
        other_misses = misses[~is_plain]
        misses = np.concatenate([plain_misses, other_misses])
        encoded = [
            *self._ask_together(words.take(plain_misses)),
            self._ask(words.take(other_misses)),
        ]
        new_entries = pa.table(
            {"word": words.take(misses), "ids": pa.concat_arrays(encoded)}
        )
        if len(misses) and self._memo.nbytes < MAX_CACHE_BYTES:
            self._memo = pa.concat_tables([self._memo, new_entries])
        ids = pa.concat_arrays(cached_ids.chunks + new_entries["ids"].chunks)
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return pa.array(
            (encode(text).ids for text in _decode_texts(texts)),
            _TOKEN_IDS_TYPE,
            size=len(texts),
        )

    def _ask_together(self, words: pa.Array) -> Iterator[pa.ListArray]:
        """Encode words matching `_PLAIN_WORD` in concatenated batches to reduce tokenizer calls."""
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = _decode_texts(words[batch_start : batch_start + _WORDS_PER_CALL])
            encoding = self._tokenizer.encode("".join(batch), add_special_tokens=False)
            token_starts = np.array([start for start, _ in encoding.offsets])
            offsets = token_starts.searchsorted(
                sizes_to_offsets([len(word) for word in batch])
            )
            yield list_array(
                pa.array(encoding.ids, _TOKEN_IDS_TYPE.value_type), offsets
            )
