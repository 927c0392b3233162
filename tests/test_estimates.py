"""Test that sketches and other approximations stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallyloom.plans import books, people, ratings
from tallyloom.plans.common_sql import WORDS_CTE
from tests.comparison import run_sql, sample_dir


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, awkward_dir, data_dir):
    dataset_dirs = {
        "sample": sample_dir("sf0.1"),
        "awkward": awkward_dir,
        "empty": data_dir(),
    }
    return dataset_dirs[request.param]


def test_approx_movie_audience_is_within_error_bounds(spark, folder):
    sql = """SELECT movie_id, count(*), count(DISTINCT user_id) FROM ratings
             WHERE user_id IS NOT NULL AND movie_id IS NOT NULL GROUP BY 1 ORDER BY 1"""
    actual = sorted(ratings.approx_movie_audience(spark, folder).collect())
    for row, (movie_id, num_ratings, num_users) in zip(
        actual, run_sql(folder, sql)[1], strict=True
    ):
        assert row[:2] == (movie_id, num_ratings)
        assert row.users_estimate == pytest.approx(num_users, rel=0.05)


@pytest.mark.parametrize("one_in", [1000, 100])
def test_approx_frequent_words_are_within_error_bounds(spark, folder, one_in):
    exact_counts = dict(
        run_sql(
            folder, f"WITH {WORDS_CTE} SELECT word, count(*) FROM words GROUP BY 1"
        )[1]
    )
    threshold = sum(exact_counts.values()) / one_in
    approx_counts = dict(books.approx_frequent_words(spark, folder, one_in).collect())
    assert {
        word for word, n in exact_counts.items() if n >= threshold
    } <= approx_counts.keys()
    for word, estimate in approx_counts.items():
        assert exact_counts[word] >= threshold / 2
        assert abs(estimate - exact_counts[word]) <= threshold / 5


def test_approx_quantiles_are_within_rank_error_bounds(spark, folder):
    sql = """SELECT age, list(friends ORDER BY friends) FROM people
             WHERE age IS NOT NULL AND friends IS NOT NULL GROUP BY 1 ORDER BY 1"""
    actual = sorted(people.approx_friends_quantiles(spark, folder).collect())
    for row, (age, values) in zip(actual, run_sql(folder, sql)[1], strict=True):
        assert row[:2] == (age, len(values))
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[2:]):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = row.n / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row.n <= max_rank + tolerance
            )
