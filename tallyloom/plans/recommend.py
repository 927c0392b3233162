"""Item-based and popularity-based recommenders, and their evaluation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, when

from tallyloom.functions.numeric import rounded_sort_key, cosine_similarity
from tallyloom.operators.cooccurrence import PAIR, cell_pairs_among, supported_totals
from tallyloom.operators.ordinals import RangeIndex
from tallyloom.operators.ranking import count_by_key, top_k_per_group
from tallyloom.operators.ratings import rating_matrix
from tallyloom.operators.similarity import (
    MIN_SCORE,
    MIN_STRENGTH,
    RATING_TERMS,
    top_k_neighbours,
    neighbour_pairs,
)
from tallyloom.operators.skew import (
    broadcast_or_salted_join,
    broadcast_or_salted_joins,
    apply_by_key,
    fits_broadcast,
    find_hot_keys,
)
from tallyloom.operators.splits import hold_out_first, with_folds
from tallyloom.sources.scratch import checkpoint, materialize, save_with_metrics


def _recommend_from_neighbours(
    matrix: DataFrame, min_score: float, min_strength: int, neighbours: int, k: int
) -> DataFrame:
    """Return each user's top `k` unseen movies by the similarity-weighted sum of their ratings."""
    top_neighbours = top_k_neighbours(
        neighbour_pairs(matrix, min_score, min_strength), neighbours
    )
    # Each movie with a neighbour is also its own candidate, with a null score to mark it as seen.
    candidate_expr = "stack(2, similar_id, score, if(place = 1, movie_id, NULL), NULL)"
    candidate_lookup = top_neighbours.selectExpr(
        "movie_id", f"{candidate_expr} AS (candidate, score)"
    )
    candidate_lookup, row_count, _ = save_with_metrics(
        candidate_lookup.dropna(subset=["candidate"])
    )

    def recommend(ratings: DataFrame) -> DataFrame:
        contributions = broadcast_or_salted_join(
            ratings, candidate_lookup, "movie_id", size=row_count
        )
        candidates = contributions.groupBy("user_id", "candidate").agg(
            expr("sum(score * rating) AS weight"),
            expr("count(*) AS sources"),
            expr("any(score IS NULL) AS seen"),
        )
        sort_order = [rounded_sort_key(col("weight"), 6).desc(), "candidate"]
        return top_k_per_group(candidates.filter("NOT seen"), "user_id", sort_order, k)

    if fits_broadcast(row_count, len(candidate_lookup.columns)):
        # Partition by user first: a broadcast join preserves that, so its output needs no shuffle.
        recommendations = apply_by_key(
            matrix, "user_id", find_hot_keys(matrix, "user_id"), recommend
        )
    else:
        recommendations = recommend(matrix)
    return recommendations.selectExpr(
        "user_id", "place", "candidate AS movie_id", "weight", "sources"
    )


def viewer_recommendations(
    spark: SparkSession,
    data_dir: str,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
    neighbours: int = 10,
    k: int = 10,
) -> DataFrame:
    """Recommend unseen movies to each user from the nearest neighbours of the movies they rated."""
    return _recommend_from_neighbours(
        rating_matrix(spark, data_dir), min_score, min_strength, neighbours, k
    )


def holdout_neighbour_hits(
    spark: SparkSession,
    data_dir: str,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
    neighbours: int = 10,
    k: int = 10,
) -> DataFrame:
    """Count each eligible user's held-out movies in their top `k` item-based recommendations.

    Uses the same holdout and output schema as `holdout_popularity_hits`, so results are comparable.
    """
    train, test = hold_out_first(rating_matrix(spark, data_dir, "line_no"))
    recommendations = _recommend_from_neighbours(
        train.drop("line_no"), min_score, min_strength, neighbours, k
    )
    return (
        test.join(recommendations.hint("merge"), ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(expr("int(count(place)) AS hits"), expr("min(place) AS first_hit"))
    )


def _neighbour_scores_by_fold(
    ratings: DataFrame, folds: int, min_score: float, min_strength: int
) -> DataFrame:
    """Return movie pairs with a `scores` array of their similarity with each fold held out.

    A score is null unless the pair exceeds both thresholds for that fold. All folds are computed in
    one pass, since a pair of ratings contributes to every fold that contains neither of them.
    """
    fold_ids = range(1, folds + 1)
    terms = {
        f"{name}_{fold}": f"if(fold1 != {fold} AND fold2 != {fold}, {term}, 0)"
        for fold in fold_ids
        for name, term in {"strength": "1", **RATING_TERMS}.items()
    }
    scores = []
    for fold in fold_ids:
        score = cosine_similarity(
            col(f"sum_xy_{fold}"), col(f"sum_xx_{fold}"), col(f"sum_yy_{fold}")
        )
        has_support = col(f"strength_{fold}") > min_strength
        scores.append(when(has_support & (score > min_score), score))
    pair_totals = supported_totals(ratings, terms, min_strength)
    pairs = pair_totals.select(*PAIR, array(*scores).alias("scores"))
    return materialize(pairs.filter("array_max(scores) IS NOT NULL"))


def item_based_cross_validation(
    spark: SparkSession,
    data_dir: str,
    folds: int = 5,
    min_score: float = MIN_SCORE,
    min_strength: int = MIN_STRENGTH,
) -> DataFrame:
    """Cross-validate item-based rating predictions, reporting coverage and RMSE per fold.

    Predictions fall back to the training mean when the user has no training rating for any of the
    movie's neighbours.
    """
    ratings = with_folds(rating_matrix(spark, data_dir, "line_no"), folds).drop(
        "line_no"
    )
    neighbours = _neighbour_scores_by_fold(ratings, folds, min_score, min_strength)
    # Emit both directions: two ratings in different folds each help predict the other.
    both_directions = """array(
        named_struct('movie_id', movie1, 'fold', fold1, 'rating', rating1, 'evidence', rating2),
        named_struct('movie_id', movie2, 'fold', fold2, 'rating', rating2, 'evidence', rating1))"""
    predictions = (
        cell_pairs_among(ratings, neighbours, values_per_row=folds + 2)
        .filter("fold1 != fold2")
        .selectExpr("user_id", "scores", f"inline({both_directions})")
        .selectExpr("* EXCEPT (scores)", "scores[fold - 1] AS score")
        .filter("score IS NOT NULL")
        .unionByName(ratings, allowMissingColumns=True)
        .groupBy("user_id", "movie_id", "fold", "rating")
        .agg(expr("try_divide(sum(score * evidence), sum(score)) AS predicted"))
    )
    # One row per fold and rating value is enough to compute the RMSE.
    error_stats = predictions.groupBy("fold", "rating").agg(
        expr("count(*) AS n"),
        expr("count(predicted) AS covered"),
        expr("coalesce(sum(pow(predicted - rating, 2)), 0) AS covered_error"),
    )
    training_mean = """try_divide(
        sum(n * rating) OVER () - sum(n * rating) OVER (PARTITION BY fold),
        sum(n) OVER () - sum(n) OVER (PARTITION BY fold))"""
    squared_error = "covered_error + (n - covered) * pow(rating - training_mean, 2)"
    return (
        error_stats.withColumn("training_mean", expr(training_mean))
        .filter("training_mean IS NOT NULL")
        .groupBy("fold")
        .agg(
            expr("sum(n) AS test_rows"),
            expr("sum(covered) AS covered_rows"),
            expr(f"sqrt(sum({squared_error}) / sum(n)) AS rmse"),
        )
        .orderBy("fold")
    )


def holdout_popularity_hits(
    spark: SparkSession,
    data_dir: str,
    held_out: int = 10,
    min_ratings: int = 20,
    k: int = 10,
) -> DataFrame:
    """Count each eligible user's held-out movies among the `k` most-rated that they have not seen.

    Avoids building per-user recommendation lists: a movie's rank for a user is its global rank
    minus the number of higher-ranked movies that the user has already seen.
    """
    train, test = hold_out_first(
        rating_matrix(spark, data_dir, "line_no"), held_out, min_ratings
    )
    popularity, movie_count, _ = save_with_metrics(count_by_key(train, "movie_id"))
    popularity_index = RangeIndex(
        popularity, expr("struct(-n AS rarity, movie_id)"), movie_count
    )
    ranks = checkpoint(popularity_index.numbered("rank").drop("n"))
    test_ranks = (
        broadcast_or_salted_join(test, ranks, "movie_id", "left", movie_count)
        .groupBy("user_id")
        .agg(expr("collect_list(rank) AS targets"))
    )
    user_ranks_sql = ", ".join(
        f"max(get(targets, {i})) - count_if(rank < get(targets, {i}))"
        for i in range(held_out)
    )
    return (
        broadcast_or_salted_joins(
            train,
            {"user_id": test_ranks, "movie_id": ranks},
            values_per_row=held_out + 1,
        )
        .groupBy("user_id")
        .agg(expr(f"array({user_ranks_sql}) AS places"))
        .selectExpr("user_id", f"filter(places, place -> place <= {k:d}) AS listed")
        .selectExpr(
            "user_id", "size(listed) AS hits", "int(array_min(listed)) AS first_hit"
        )
    )
