from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm import near_dedup
from tallyloom.llm.kernels.probminhash import (
    ShingleProfile,
    probability_jaccard,
    compute_signatures,
)
from tests.llm.corpora import documents, replace_random_words, generate_text


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    weight_pair_counts = Counter((x[d], y[d]) for d in x.keys() | y.keys())
    return sum(
        n / sum(m * max(p / a, q / b) for (p, q), m in weight_pair_counts.items())
        for (a, b), n in weight_pair_counts.items()
        if a and b
    )


def make_profile(weights: dict[int, int]) -> ShingleProfile:
    shingles = sorted(weights)
    return ShingleProfile(
        np.array(shingles, np.uint64), np.array([weights[s] for s in shingles])
    )


def brute_force_duplicate_classes(rows: list[tuple]) -> list[tuple]:
    """Cluster near-duplicates pairwise and return (doc_id, class_id, class_size, kept) rows."""
    words = [text.encode().split() for _, text in rows]
    shingle_counts = [
        Counter(hash(tuple(w[i : i + 5])) for i in range(max(len(w) - 4, 1)))
        for w in words
    ]
    shingle_sets, labels = [set(counts) for counts in shingle_counts], list(
        range(len(rows))
    )
    for i, j in combinations(range(len(rows)), 2):
        if labels[i] != labels[j] and not shingle_sets[i].isdisjoint(shingle_sets[j]):
            if (
                reference_probability_jaccard(shingle_counts[i], shingle_counts[j])
                >= 0.8 - 1e-12
            ):
                old_label, new_label = labels[j], labels[i]
                labels = [
                    new_label if label == old_label else label for label in labels
                ]
    classes = defaultdict(list)
    for label, (doc_id, _) in zip(labels, rows):
        classes[label].append(doc_id)
    sorted_classes = (
        sorted(ids, key=lambda i: (i is None, i or 0)) for ids in classes.values()
    )
    return [
        (i, ids[0], len(ids), n == 0)
        for ids in sorted_classes
        for n, i in enumerate(ids)
    ]


def test_large_groups_are_resolved_without_assigning_all_members_to_blocks(
    spark, monkeypatch
):
    def spy_on_blocks(members_df):
        block_row_counts.append(original_blocks(members_df).count())
        return original_blocks(members_df)

    block_row_counts = []
    original_blocks = near_dedup._blocks
    monkeypatch.setattr(near_dedup, "_blocks", spy_on_blocks)
    monkeypatch.setattr(near_dedup, "TILE_BYTES", 30_000)
    shared_prefix = generate_text(120, 1)
    base_text = generate_text(300, 2)
    texts = [replace_random_words(base_text, 1, n) for n in range(600)]
    texts += [f"{shared_prefix} {generate_text(25, 1000 + n)}" for n in range(600)]
    result_df = near_dedup.near_duplicates(documents(spark, enumerate(texts)))
    assert result_df.filter("kept").count() == 601
    assert sum(block_row_counts) < len(texts)


weight_tables = st.dictionaries(st.integers(0, 12), st.integers(1, 6), min_size=1)


@given(weight_tables, weight_tables)
def test_probability_jaccard_matches_reference(x, y):
    expected = reference_probability_jaccard(Counter(x), Counter(y))
    assert probability_jaccard(make_profile(x), make_profile(y)) == pytest.approx(
        expected
    )


@pytest.mark.parametrize(
    ("x", "y"),
    [
        ({1: 9, 2: 1}, {1: 1, 2: 9}),
        ({1: 1, 2: 2}, {1: 5, 2: 10}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: 1 + n % 7 for n in range(50)}, {n: 1 + n % 3 for n in range(10, 70)}),
    ],
)
def test_signatures_estimate_similarity_and_are_independent_of_batching(x, y):
    signature_x, signature_y = compute_signatures(
        [make_profile(x), make_profile(y)], 4096
    )
    expected = reference_probability_jaccard(Counter(x), Counter(y))
    assert np.mean(signature_x == signature_y) == pytest.approx(expected, abs=0.03)
    assert np.array_equal(compute_signatures([make_profile(y)], 4096)[0], signature_y)
