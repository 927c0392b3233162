import hashlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import jobs
from tallyloom.llm.bpe import BytePairTokenizer
from tallyloom.llm.corpus import resolve_tokenizer_path
from tallyloom.llm.kernels.byte_pairs import BytePairCodec
from tallyloom.llm.kernels.word_memo import CachingTokenizer
from tests.comparison import sample_dir
from tests.llm.corpora import load_reference_tokenizer
from tests.test_plans import get_executed_plan, count_shuffles

TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "'",
    "'s",
    "'ll",
    ".",
    ",",
    "the",
    "aaa",
    "é",
    "à",
    " ",
    "́",
]
TEXT_FRAGMENTS += [
    "12",
    "====",
    "<|endoftext|>",
    "<|startoftext|>",
    "\x1c",
    "\x85",
    " ",
    "Σ",
]
texts = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map("".join),
    min_size=1,
)


@pytest.fixture(scope="module")
def library():
    return load_reference_tokenizer(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def codec(library):
    return BytePairCodec(library.to_str())


@pytest.fixture(
    scope="module", params=[jobs.BYTE_TOKENIZER, jobs.WORD_TOKENIZER, "prefix space"]
)
def memo_and_library(request):
    reference = load_reference_tokenizer(
        request.param.replace("prefix space", jobs.BYTE_TOKENIZER)
    )
    if request.param == "prefix space":
        reference.pre_tokenizer.add_prefix_space = True
    return CachingTokenizer(reference.to_str()), reference


@settings(deadline=None, max_examples=300)
@given(texts)
def test_encode_matches_reference_and_round_trips(codec, library, batch):
    (ids,) = codec.encode([pa.array(batch)])
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in batch
    ]
    assert next(codec.decode([ids])).to_pylist() == batch


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 60_000)))
def test_decode_matches_reference(codec, library, ids):
    (decoded,) = codec.decode([pa.array([ids], pa.list_(pa.int32()))])
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


@settings(deadline=None, max_examples=200)
@given(texts)
def test_caching_tokenizer_matches_reference(memo_and_library, batch):
    caching_tokenizer, reference = memo_and_library
    ids, offsets = caching_tokenizer.encode(pa.array(batch), end_id=7)
    expected = [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in batch
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_forced_cuts_split_unmergeable_byte_pairs(codec):
    boundary_mask = codec.forced_cuts(np.frombuffer(b"the cat\n", np.uint8))
    assert np.flatnonzero(boundary_mask).tolist() == [0, 3, 7, 8]


def test_null_and_unknown_ids_are_skipped(spark):
    tokenizer = BytePairTokenizer(spark, resolve_tokenizer_path(jobs.BYTE_TOKENIZER))
    ids_df = spark.createDataFrame(
        [(None,), ([64, None, -1, 2**40, 65],)], "ids array<bigint>"
    )
    assert [text for text, in ids_df.select(tokenizer.decode("ids")).collect()] == [
        "",
        "ab",
    ]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec(
            Path(resolve_tokenizer_path(jobs.WORD_TOKENIZER)).read_text("utf-8")
        )


def test_round_trip_encodes_once_without_shuffle(spark):
    result_df = jobs.token_round_trip(spark, sample_dir("sf0.001"))
    assert (
        get_executed_plan(result_df).count("encode("),
        count_shuffles(result_df),
    ) == (1, 0)
