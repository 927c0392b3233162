import random
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm import jobs
from tallyloom.llm.corpus import resolve_tokenizer_path
from tallyloom.llm.kernels.bins import best_fit, minimise_bins, improve_packing
from tallyloom.llm.packing import assemble_sequences, tokenize_and_split, pack
from tests.llm.corpora import documents


def best_fit_decreasing(lengths, capacity):
    return best_fit(sorted(lengths, reverse=True), capacity)


def group_and_validate_sequences(rows, capacity: int) -> list[list]:
    """Group rows by sequence, asserting that chunks are contiguous and fit within `capacity`."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert (
            offsets == [chunk.offset for chunk in chunks] and total_length <= capacity
        )
    return list(sequences.values())


@pytest.mark.parametrize(
    ("lengths", "capacity", "fewest"),
    [([3, 3, 2, 2, 2, 2], 7, 2), ([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, 100, 10)],
)
def test_local_search_uses_fewer_bins_than_best_fit(lengths, capacity, fewest):
    greedy_bins = best_fit_decreasing(lengths, capacity)
    assert len(improve_packing(greedy_bins, capacity)) <= fewest < len(greedy_bins)


def test_local_search_halves_gap_to_lower_bound_for_medium_lengths():
    rng = random.Random(1)
    lengths = [rng.randint(400, 900) for _ in range(3000)]
    greedy_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = sum(lengths) / 2048
    assert len(minimise_bins(lengths, 2048)) - lower_bound < 0.5 * (
        len(greedy_bins) - lower_bound
    )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_chunks_and_never_lowers_sum_of_squared_loads(lengths):
    greedy_bins = best_fit_decreasing(lengths, 30)
    improved_bins = improve_packing(greedy_bins, 30)
    assert sorted(length for lengths in improved_bins for length in lengths) == sorted(
        lengths
    )
    assert all(0 < sum(lengths) <= 30 for lengths in improved_bins)
    assert sum(sum(b) ** 2 for b in improved_bins) >= sum(
        sum(b) ** 2 for b in greedy_bins
    )


def test_assembled_sequences_contain_chunks_at_assigned_offsets(spark):
    docs_df = documents(
        spark, [(1, "one two three four five six"), (2, None), (3, "seven")]
    )
    packed_df = pack(
        tokenize_and_split(
            docs_df, resolve_tokenizer_path(jobs.WORD_TOKENIZER), 0, capacity=5
        ),
        capacity=5,
    )
    ids_by_sequence = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert sorted(map(len, ids_by_sequence.values())) == [20, 20]
    for chunk in packed_df.collect():
        assert ids_by_sequence[chunk.sequence_id][4 * chunk.offset :].startswith(
            chunk.ids
        )


def test_pack_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack(spark.createDataFrame([(1, 5), (2, 6)], ["doc_id", "length"]), capacity=5)
