"""Test pairwise sums against brute force, and similarity jobs against hand-computed results."""

import ast
import math
import random
from itertools import combinations

import pytest
from tallyloom.operators.similarity import pair_scores, aggregate_rating_cells
from tallyloom.sources.ratings import FILE_SCHEMA
from tallyloom.stores.similarity import PairScoreStore
from tests.comparison import assert_same_rows

RATINGS = [
    (1, 10, 5),
    (1, 20, 4),
    (1, 30, 1),
    (2, 10, 3),
    (2, 20, 3),
    (3, 10, 4),
    (3, 30, 5),
]
RATINGS += [(4, 40, 0), (4, 50, 2)]
SCORES = [
    (10, 20, 29 / math.sqrt(34 * 25), 2),
    (10, 30, 25 / math.sqrt(41 * 26), 2),
    (20, 30, 1.0, 1),
    (40, 50, 0.0, 1),
]


def lines(separator):
    return [separator.join(map(str, (*rating, 0))) for rating in RATINGS]


@pytest.fixture
def matrix():
    """Return (user, movie, rating) entries for 60 users; the first five rate nearly every movie."""
    rng = random.Random(3)
    return [
        (user, movie, rng.randint(1, 5))
        for user in range(60)
        for movie in range(40)
        if rng.random() < (0.9 if user < 5 or movie == 20 else 0.15)
    ]


def brute_force_pairs(matrix):
    return [
        (a[0], a[1], b[1], a[2], b[2])
        for a, b in combinations(matrix, 2)
        if a[0] == b[0]
    ]


def test_incremental_scores_match_full_recompute(spark, matrix, tmp_path):
    rows = [(*cell, 0) for cell in matrix + matrix[::7]]
    store = PairScoreStore(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2, 0):
        store.merge(
            spark.createDataFrame(rows[batch_id::3], FILE_SCHEMA), f"part {batch_id}"
        )
    expected_df = pair_scores(
        aggregate_rating_cells(spark.createDataFrame(rows, FILE_SCHEMA))
    )
    assert_same_rows(store.read().drop("old_pairs").collect(), expected_df.collect())
