import hashlib
import os
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm import jobs
from tallyloom.llm.kernels import anchors, bwt
from tallyloom.llm.kernels.arrays import get_byte_buffers
from tallyloom.llm.repeats import find_repeats, remove_repeats
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, write_corpus
from tests.test_plans import get_executed_plan

strings = st.lists(st.sampled_from(b"\x00a\xff"), min_size=1, max_size=25).map(bytes)
collections = st.lists(strings, min_size=1, max_size=4)


def brute_force_repeat_masks(texts: list[bytes], window: int) -> list[np.ndarray]:
    """Count all windows and return, per text, a mask of the bytes covered by a repeated window."""
    hashes = [
        [hash(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(value for text_hashes in hashes for value in text_hashes)
    masks = [np.zeros(len(text), bool) for text in texts]
    for mask, text_hashes in zip(masks, hashes):
        for start in (i for i, value in enumerate(text_hashes) if counts[value] > 1):
            mask[start : start + window] = True
    return masks


def test_with_text_adds_valid_utf8_text_to_report(spark, tmp_path):
    # The repeat in the first two texts ends inside a character: à and á share their first byte.
    texts = ["1 same à", "2 same á", " same ", "untouched é", None]
    input_dir = write_corpus(tmp_path, list(enumerate(texts)), [])
    report = jobs.repeated_passages(spark, input_dir, 5).toArrow().sort_by("doc_id")
    report_with_text = (
        jobs.repeated_passages(spark, input_dir, 5, with_text=True)
        .toArrow()
        .sort_by("doc_id")
    )
    assert report_with_text.drop_columns("text").equals(report)
    assert report_with_text["text"].to_pylist() == [
        "1\ufffd",
        "2\ufffd",
        "",
        "untouched é",
        "",
    ]


@settings(deadline=None)
@given(st.lists(collections, min_size=1, max_size=4), st.integers(1, 9))
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, depth):
    merged = bwt.BWTInterleave(
        [bwt.build_bwt(*get_byte_buffers(pa.array(shard))) for shard in shards]
    )
    merged.refine(depth)
    texts = [text for shard in shards for text in shard]
    prefixes = [text[i : i + depth] for text in texts for i in range(len(text) + 1)]
    sorted_prefixes = sorted(prefixes)
    rows = merged.rows_of(np.array([len(text) + 1 for text in texts]))
    assert [sorted_prefixes[rank] for rank in merged.block[rows]] == prefixes
    assert merged.lcp[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in pairwise(sorted_prefixes)
    ]


@settings(deadline=None)
@given(collections, st.integers(1, 8))
def test_anchor_runs_cover_every_repeated_window(texts, window):
    batch = pa.record_batch(
        {"key": range(len(texts)), "data": texts, "copies": [1] * len(texts)}
    )
    weights, anchors_by_window = Counter(), {}
    for runs in anchors.anchor_runs([batch], window, (window + 1) // 2):
        for run in runs.to_pylist():
            weights[run["anchor"]] += run["weight"]
            for i in range(run["start"], run["stop"]):
                anchors_by_window.setdefault(
                    texts[run["key"]][i : i + window], []
                ).append(run["anchor"])
    assert sum(map(len, anchors_by_window.values())) == sum(
        max(len(t) - window + 1, 0) for t in texts
    )
    for first, *others in anchors_by_window.values():
        assert not others or (set(others) == {first} and weights[first] > 1)


def test_find_repeats_returns_expected_spans(spark):
    texts = ["xabcdy", "zabcd", "abc", "dy12", "qqqqq", "wxyz-wxyz"]
    actual = sorted(
        find_repeats(documents(spark, enumerate(texts)), min_bytes=4).collect()
    )
    assert [row.spans for row in actual] == [
        [(1, 5)],
        [(1, 5)],
        [],
        [],
        [(0, 5)],
        [(0, 4), (5, 9)],
    ]
    assert [row.kept for row in actual] == [b"xy", b"z", b"abc", b"dy12", b"", b"-"]


def test_remove_repeats_preserves_character_boundaries_and_other_columns(spark):
    rows = [
        (1, "1 same à", "a"),
        (2, "2 same á", "b"),
        (3, " same ", "c"),
        (4, None, "d"),
    ]
    docs = spark.createDataFrame(rows, "doc_id int, text string, cut string")
    deduplicated_df = remove_repeats(docs, 5)
    assert get_executed_plan(deduplicated_df).count("ArrowEvalPython") == 1
    assert_same_rows(deduplicated_df.collect(), [(1, "1", "a"), (2, "2", "b"), rows[3]])


def test_rejects_zero_min_bytes(spark):
    with pytest.raises(ValueError, match="min_bytes"):
        find_repeats(documents(spark, []), min_bytes=0)


@pytest.mark.parametrize("report_bytes", [0, 401])
def test_rejects_out_of_range_report_bytes(spark, report_bytes):
    with pytest.raises(ValueError, match="report_bytes"):
        find_repeats(documents(spark, []), 400, report_bytes)
