"""Tests that compare job output with hand-computed results on small datasets."""

import datetime
import math

from tallyloom.plans import paths, recommend, weather
from tests.comparison import assert_same_rows
from tests.datasets import make_adjacency_lines, numbered


def make_ratings(*rows):
    return numbered((*row, 0) for row in rows)


def test_shortest_path_breaks_ties_by_lowest_predecessor_id(spark, data_dir):
    edges = [(1, 2), (1, 3), (2, 5), (3, 4), (4, 6), (5, 6)]
    input_dir = data_dir(
        hero_graph=make_adjacency_lines(edges), hero_names=[(3, "B"), (3, "A")]
    )
    shortest_path = [(0, 1, None), (1, 3, "A"), (2, 4, None), (3, 6, None)]
    for source, target, expected in (
        (1, 6, shortest_path),
        (1, 1, shortest_path[:1]),
        (6, 1, []),
    ):
        assert (
            paths.shortest_hero_path(spark, input_dir, source, target).collect()
            == expected
        )


def test_frost_spell_ends_on_corrected_flagged_or_missing_reading(spark, data_dir):
    readings = [
        (1, -50, None),
        (2, -100, None),
        (3, -50, None),
        (3, 0, None),
        (4, -50, None),
    ]
    readings += [(5, -50, "S"), (6, -50, None), (8, -200, None)]
    dates = {day: datetime.date(2024, 1, day) for day in range(1, 9)}
    rows = numbered(
        ("A", dates[day], "TMIN", tenths, flag) for day, tenths, flag in readings
    )
    spells = [(1, 2, 2, 14.0), (4, 4, 1, 23.0), (6, 6, 1, 23.0), (8, 8, 1, -4.0)]
    expected = [
        ("A", dates[start_day], dates[end_day], *rest)
        for start_day, end_day, *rest in spells
    ]
    assert_same_rows(
        weather.frost_spells(spark, data_dir(weather=rows)).collect(), expected
    )


def test_cross_validation_predicts_from_neighbours_with_mean_fallback(spark, data_dir):
    first_fold = [(1, 7, 4), (1, 8, 4), (2, 7, 1)]
    second_fold = [(2, 8, 3), (3, 7, 5), (4, 8, 4)]
    input_dir = data_dir(ratings=make_ratings(*first_fold, *second_fold))
    # Movies 7 and 8 are neighbours only when training on the first fold, which predicts
    # a rating of 1 for user 2 (actual: 3).
    expected = [
        (1, 3, 0, math.sqrt((0 + 0 + 9) / 3)),
        (2, 3, 1, math.sqrt((4 + 4 + 1) / 3)),
    ]
    result_df = recommend.item_based_cross_validation(
        spark, input_dir, folds=2, min_strength=0
    )
    assert_same_rows(result_df.collect(), expected)


def test_held_out_neighbour_of_training_movie_counts_as_hit(spark, data_dir):
    target_user_ratings = [(1, movie, 4) for movie in range(1, 21)]
    # Other users co-rate training movies 19 and 20 with movie 99, and only 18 with held-out movie 3.
    other_user_ratings = [
        (2, 19, 5),
        (2, 99, 5),
        (3, 20, 5),
        (3, 99, 5),
        (4, 18, 5),
        (4, 3, 5),
    ]
    input_dir = data_dir(
        ratings=make_ratings(*target_user_ratings, *other_user_ratings)
    )
    assert recommend.holdout_neighbour_hits(
        spark, input_dir, min_strength=0
    ).collect() == [(1, 1, 2)]
