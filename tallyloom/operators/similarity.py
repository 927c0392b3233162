"""Cosine similarity of movies over their common raters.

Ratings are not mean-centred, and a user who rated only one of two movies contributes to neither norm.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr, sqrt

from tallyloom.functions.numeric import rounded_sort_key, cosine_similarity
from tallyloom.operators.cooccurrence import (
    PAIR,
    SelfProduct,
    both_directions,
    of_popular_movies,
    supported_totals,
    totals_among,
)
from tallyloom.operators.ranking import sum_by_key, top_k_per_group
from tallyloom.operators.ratings import HAS_IDS
from tallyloom.operators.skew import broadcast_or_salted_join, fits_broadcast
from tallyloom.sources.scratch import checkpoint, save_with_metrics

# Two movies are neighbours when their score and strength (co-rating count) exceed these thresholds.
MIN_SCORE = 0.97
MIN_STRENGTH = 50
# About three standard errors of a cosine near MIN_SCORE, multiplied by sqrt(number of raters).
SCORE_MARGIN = 0.08
# Default movie ID for neighbour queries.
DEFAULT_MOVIE = 50

# A cell aggregates all rows for one user and movie: the row count, the non-null rating count,
# and the sum and sum of squares of the ratings.
CELL_SCHEMA = "user_id bigint, movie_id bigint, copies bigint, rated bigint, stars double, squares double"
MOMENTS = {
    "copies": "1",
    "rated": "int(rating IS NOT NULL)",
    "stars": "double(rating)",
    "squares": "double(rating) * rating",
}
# Contribution of two cells to a movie pair's sums, equivalent to cross-joining their rows.
MOMENT_TERMS = {
    "strength": "rated1 * rated2",
    "sum_xy": "stars1 * stars2",
    "sum_xx": "squares1 * copies2",
    "sum_yy": "copies1 * squares2",
}
# The same sums for cells that hold a single rating each.
RATING_TERMS = {
    "sum_xy": "rating1 * rating2",
    "sum_xx": "rating1 * rating1",
    "sum_yy": "rating2 * rating2",
}


def cosine_score() -> Column:
    """Compute the cosine similarity `score` from sum_xy, sum_xx and sum_yy."""
    return cosine_similarity(col("sum_xy"), col("sum_xx"), col("sum_yy")).alias("score")


def is_neighbour(min_score: float, min_strength: int) -> Column:
    """Return a predicate for rows whose score and strength both exceed their thresholds."""
    return (col("score") > min_score) & (col("strength") > min_strength)


def neighbour_sort_order(tie_breaker: str) -> list[Column]:
    """Return the neighbour sort order: score and strength descending, then `tie_breaker`."""
    return [
        rounded_sort_key(col("score"), 9).desc(),
        desc("strength"),
        asc(tie_breaker),
    ]


def ratings_as_cells(ratings: DataFrame) -> DataFrame:
    """Convert each raw rating to a cell without aggregating."""
    moments = [f"{term} AS {name}" for name, term in MOMENTS.items()]
    return ratings.filter(HAS_IDS).selectExpr("user_id", "movie_id", *moments)


def aggregate_rating_cells(ratings: DataFrame) -> DataFrame:
    """Aggregate raw ratings into one cell per user and movie so duplicates cause no join fan-out."""
    return sum_by_key(ratings_as_cells(ratings), "user_id", "movie_id")


def pair_scores(cells: DataFrame) -> DataFrame:
    """Compute movie1, movie2, score and num_pairs for all co-rated movies from stored cells.

    Duplicate rows multiply the pair count, and ratings are not range-checked. Each sum skips only
    its own null terms.
    """
    sums = SelfProduct(cells).totals(MOMENT_TERMS)
    return sums.select(*PAIR, cosine_score(), expr("strength AS num_pairs"))


def pair_sum_deltas(
    new_cells: DataFrame, stored_cells: DataFrame | None = None
) -> DataFrame:
    """Compute the increments that `new_cells` add to the pair sums of any `stored_cells`."""
    if stored_cells is None:
        return SelfProduct(new_cells).totals(MOMENT_TERMS)
    cells = new_cells.selectExpr("*", "true AS new").unionByName(
        stored_cells.selectExpr("*", "false new")
    )
    sums = SelfProduct(checkpoint(cells), leading="new").totals(MOMENT_TERMS)
    return sums.filter("movie1 != movie2")


def sums_against(
    anchor: DataFrame, others: DataFrame, shared: str, compared: str
) -> DataFrame:
    """Compute the pair sums between one row or column of the rating matrix and each of the others.

    `anchor` holds the cells of one movie (`shared` is user_id and `compared` is movie_id) or of
    one user (the reverse). The cost is linear in the number of cells.
    """
    anchor_moments, num_rows, _ = save_with_metrics(
        anchor.selectExpr(shared, *(f"{m} AS {m}1" for m in MOMENTS))
    )
    if not fits_broadcast(num_rows, len(anchor_moments.columns)):
        # The join has to shuffle `others`, so pre-aggregate its duplicates.
        others = checkpoint(sum_by_key(others, shared, compared))
    other_moments = others.selectExpr(
        shared, compared, *(f"{m} AS {m}2" for m in MOMENTS)
    )
    sums = [expr(f"sum({term}) AS {name}") for name, term in MOMENT_TERMS.items()]
    return (
        broadcast_or_salted_join(other_moments, anchor_moments, shared, size=num_rows)
        .groupBy(compared)
        .agg(*sums)
    )


def scores_against_movie(cells: DataFrame, movie_id: int) -> DataFrame:
    """Return movie_id, score and strength for every movie sharing a rater with the given one."""
    is_anchor = col("movie_id") == movie_id
    anchor = sum_by_key(cells.filter(is_anchor), "user_id", "movie_id")
    sums = sums_against(anchor, cells.filter(~is_anchor), "user_id", "movie_id")
    return sums.select("movie_id", cosine_score(), "strength")


def _filter_neighbours(
    sums: DataFrame, min_score: float, min_strength: int
) -> DataFrame:
    return sums.select(*PAIR, cosine_score(), "strength").filter(
        is_neighbour(min_score, min_strength)
    )


def neighbour_pairs(
    ratings: DataFrame, min_score: float, min_strength: int
) -> DataFrame:
    """Return movie1, movie2, score and strength for all neighbour pairs.

    `ratings` must be deduplicated to one row per user and movie.
    """
    cells = ratings.select("user_id", "movie_id", "rating")
    return _filter_neighbours(
        supported_totals(cells, RATING_TERMS, min_strength), min_score, min_strength
    )


def estimated_neighbour_pairs(
    ratings: DataFrame,
    min_score: float,
    min_strength: int,
    sampling_factor: int,
    tolerance: float,
) -> DataFrame:
    """Approximate `neighbour_pairs` using a sample of one in `sampling_factor` users.

    Pairs clearly below the thresholds in the sample are pruned. A pair's estimate is accepted if
    its score is clearly above the threshold and three relative standard errors of its strength are
    within `tolerance`. The remaining borderline pairs are computed exactly by adding the ratings of
    the unsampled users.
    """
    cells = of_popular_movies(
        ratings.select("user_id", "movie_id", "rating"), min_strength
    )
    is_sampled = expr(f"pmod(xxhash64(user_id, 0), {sampling_factor:d}) = 0")
    unsampled_fraction = 1 - 1 / sampling_factor
    # Even a pair just above min_strength passes the sample threshold with 99% probability.
    expected_strength = (min_strength + 1) / sampling_factor
    sample_threshold = (
        math.ceil(
            expected_strength - 2.3 * math.sqrt(expected_strength * unsampled_fraction)
        )
        - 1
    )
    error_margin = SCORE_MARGIN / sqrt("strength")
    sampled = supported_totals(cells.filter(is_sampled), RATING_TERMS, sample_threshold)
    sampled = checkpoint(sampled.filter(cosine_score() + error_margin > min_score))

    min_confident_strength = max(
        unsampled_fraction * (3 / tolerance) ** 2, min_strength
    )
    is_confident = (col("strength") > min_confident_strength) & (
        cosine_score() - error_margin > min_score
    )
    borderline = sampled.filter(~is_confident)
    unsampled_sums = totals_among(
        cells.filter(~is_sampled), borderline.select(*PAIR), RATING_TERMS
    )
    exact = sum_by_key(borderline.unionByName(unsampled_sums), *PAIR)
    estimated = sampled.filter(is_confident).withColumn(
        "strength", col("strength") * sampling_factor
    )
    return _filter_neighbours(exact.unionByName(estimated), min_score, min_strength)


def top_k_neighbours(pairs: DataFrame, k: int) -> DataFrame:
    """Return each movie's top `k` neighbours as movie_id, similar_id, score, strength and place."""
    directed = both_directions(pairs, "movie_id", "similar_id")
    return top_k_per_group(directed, "movie_id", neighbour_sort_order("similar_id"), k)
