"""Incremental cosine similarity between a target movie and all other movies."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.operators.similarity import (
    CELL_SCHEMA,
    DEFAULT_MOVIE,
    MIN_SCORE,
    MIN_STRENGTH,
    is_neighbour,
    aggregate_rating_cells,
    cosine_score,
    sums_against,
)
from tallyloom.sources import ratings
from tallyloom.sources.scratch import materialize
from tallyloom.streaming.job import StreamJob, upsert_running_totals


class SimilarMovies(StreamJob):
    """Maintain a target movie's similarity to all other movies as ratings files arrive."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        movie_id: int = DEFAULT_MOVIE,
        max_files: int | None = None,
    ):
        super().__init__(spark, inbox, output_dir, max_files)
        self._movie_id = movie_id
        self._own = self.table("own_cells", CELL_SCHEMA, order=["user_id"])
        self._others = self.table("other_cells", CELL_SCHEMA, order=["user_id"])
        schema = "movie_id bigint, strength bigint, sum_xy double, sum_xx double, sum_yy double"
        self._sums = self.table("sums", schema, ["movie_id"])

    def source(self) -> DataFrame:
        ratings_df = self.reader().csv(
            self.inbox, ratings.FILE_SCHEMA, **ratings.FILE_OPTIONS
        )
        return ratings_df.dropna(subset=["rating"])

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        incoming_df = materialize(aggregate_rating_cells(batch_df))
        is_target = col("movie_id") == self._movie_id
        target_df = incoming_df.filter(is_target)
        others_df = incoming_df.filter(~is_target)
        stored_target_df = self._own.read(only=others_df.select("user_id"))
        stored_others_df = self._others.read(only=target_df.select("user_id"))
        sum_pairs = partial(sums_against, shared="user_id", compared="movie_id")
        # Every new pair has a new rating on at least one side.
        deltas_df = sum_pairs(target_df, others_df.unionByName(stored_others_df)).union(
            sum_pairs(stored_target_df, others_df)
        )
        upsert_running_totals(self._sums, deltas_df, "movie_id", batch_name)
        self._own.commit(target_df, batch_name)
        self._others.commit(others_df, batch_name)

    def result(self) -> DataFrame:
        scores_df = self._sums.read().select("movie_id", cosine_score(), "strength")
        return scores_df.withColumn(
            "recommended", is_neighbour(MIN_SCORE, MIN_STRENGTH)
        )
