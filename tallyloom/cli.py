"""Command-line interface. Each job is a subcommand whose parameters are exposed as options."""

import argparse
import inspect
from collections.abc import Callable, Mapping, Sequence
from typing import get_args

from pyspark.sql import SparkSession

from tallyloom.plans import (
    books,
    catalog,
    feed,
    heroes,
    loading,
    models,
    network,
    paths,
    people,
    ratings,
    recommend,
    similarity,
    splits,
    weather,
)
from tallyloom.session import build_session
from tallyloom.streaming.counts import DailyMovieCounts, PopularMovies, WordCounts
from tallyloom.streaming.feed import FeedIngest, RatingHistogram, RatingSessions
from tallyloom.streaming.heroes import HeroDegree
from tallyloom.streaming.similarity import SimilarMovies
from tallyloom.streaming.weather import RecordLows

BATCH_JOBS = {
    job.__name__: job
    for job in (
        loading.import_table,
        ratings.rating_histogram,
        ratings.popular_movies,
        ratings.top_rated_movies,
        ratings.popular_movies_by_genre,
        ratings.movie_rating_profile,
        ratings.genre_ratings_by_demographic,
        ratings.monthly_rating_trend,
        ratings.approx_movie_audience,
        ratings.ratings_audit,
        ratings.ratings_release,
        feed.rating_feed_load,
        feed.ratings_upsert,
        catalog.movie_catalog_load,
        catalog.movie_titles_ascii,
        similarity.movie_similarity,
        similarity.similar_movies,
        similarity.similar_movies_export,
        similarity.similar_movies_from_export,
        similarity.similarity_export_reload,
        similarity.movie_similarity_refresh,
        similarity.similar_movies_all,
        similarity.approx_movie_similarity,
        similarity.movie_similarity_measures,
        similarity.movies_liked_together,
        similarity.similar_viewers,
        similarity.movie_clusters,
        splits.kfold_split,
        splits.holdout_split,
        splits.holdout_split_capped,
        splits.fold_summary,
        splits.split_files_audit,
        recommend.viewer_recommendations,
        recommend.item_based_cross_validation,
        recommend.holdout_popularity_hits,
        recommend.holdout_neighbour_hits,
        models.factor_rating_prediction,
        models.factor_cross_validation,
        models.factor_recommendations,
        models.factor_similar_movies,
        models.rating_bias_model,
        models.viewer_segments,
        heroes.hero_degree,
        heroes.most_connected_hero,
        heroes.least_connected_heroes,
        heroes.hero_degree_literal,
        heroes.hero_degree_distribution,
        heroes.hero_graph_load,
        heroes.hero_graph_audit,
        paths.degrees_of_separation,
        paths.bfs_distances,
        paths.bfs_progress,
        paths.bfs_round_state,
        paths.bfs_resume,
        paths.shortest_hero_path,
        paths.shortest_path_counts,
        network.hero_triangles,
        network.hero_suggestions,
        network.hub_closeness,
        network.nearest_hub,
        network.hero_components,
        network.hero_communities,
        network.hero_pagerank,
        network.approx_similar_heroes,
        network.approx_separation_profile,
        network.approx_hero_betweenness,
        people.friends_by_age_truncated,
        people.friends_by_age_rounded,
        people.query_people,
        people.people_preview,
        people.friends_above_age_mean,
        people.approx_friends_quantiles,
        people.friends_age_regression,
        weather.min_temperature,
        weather.station_monthly_climate,
        weather.coldest_stations_by_day,
        weather.frost_spells,
        weather.weather_daily_upsert,
        books.word_counts,
        books.book_keywords,
        books.approx_frequent_words,
    )
}
STREAM_JOBS = {
    "stream_feed_ingest": FeedIngest,
    "stream_rating_histogram": RatingHistogram,
    "stream_rating_sessions": RatingSessions,
    "stream_daily_movie_counts": DailyMovieCounts,
    "stream_popular_movies": PopularMovies,
    "stream_similar_movies": SimilarMovies,
    "stream_record_lows": RecordLows,
    "stream_word_counts": WordCounts,
    "stream_hero_degree": HeroDegree,
}
JOBS = {**BATCH_JOBS, **STREAM_JOBS}


def _add_parameters(subparser: argparse.ArgumentParser, job: Callable) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = f"--{parameter.name.replace('_', '-')}"
        arg_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
        if arg_type is bool:
            subparser.add_argument(flag, action="store_true")
        # output_dir is optional in Python, but a CLI user could not find the default location.
        elif parameter.default is parameter.empty or parameter.name == "output_dir":
            subparser.add_argument(flag, type=arg_type, required=True)
        else:
            subparser.add_argument(
                flag, type=arg_type, default=parameter.default, help="[%(default)s]"
            )


def build_parser(jobs: Mapping[str, Callable] = JOBS) -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tallyloom")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        _add_parameters(subparser, job)
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--every", help="keep running at an interval such as '1 minute'"
            )
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="otherwise show so many [20]"
        )
    return parser


def run(
    spark: SparkSession,
    options: argparse.Namespace,
    jobs: Mapping[str, Callable] = JOBS,
) -> None:
    """Run the job selected by the parsed options, then save or show its result."""
    job_kwargs = dict(vars(options))
    name, save_path, num_rows, interval = (
        job_kwargs.pop(key, None) for key in ("job", "save", "rows", "every")
    )
    if name in STREAM_JOBS:
        job = jobs[name](spark, **job_kwargs)
        job.start(interval).awaitTermination()
        result = job.result()
    else:
        result = jobs[name](spark, **job_kwargs)
    if result is None:
        return
    if save_path:
        result.write.parquet(save_path)
    else:
        result.show(num_rows, truncate=False)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS
) -> None:
    """Parse command-line arguments and run the selected job in its own Spark session."""
    options = build_parser(jobs).parse_args(argv)
    with build_session(f"tallyloom {options.job}") as spark:
        run(spark, options, jobs)
