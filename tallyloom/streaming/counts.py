"""Running counts backed by Spark's state store. Each micro-batch writes only updated counts."""

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr

from tallyloom.functions.dates import utc_day
from tallyloom.functions.text import explode_words
from tallyloom.operators.ranking import count_by_key, join_labels, top_k
from tallyloom.sources import ratings
from tallyloom.sources.tables import read_titles
from tallyloom.stores.versioned import VersionedTable
from tallyloom.streaming.job import StreamJob


class StreamingAggregationJob(StreamJob):
    """Base class for jobs that upsert a streaming aggregation into a single result table."""

    output_mode = "update"

    @property
    @abstractmethod
    def results(self) -> VersionedTable:
        """The result table."""

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert, given the aggregates updated in a micro-batch."""
        return batch_df

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        if batch_name in self.results.deliveries():
            # Already committed, but the batch must still be evaluated to advance the state store.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.results.commit(self.changes(batch_df), batch_name)

    def result(self) -> DataFrame:
        return self.results.read()


class WordCounts(StreamingAggregationJob):
    """Maintain running word counts over a stream of text files."""

    @cached_property
    def results(self) -> VersionedTable:
        return self.table("word_counts", "word string, n bigint", ["word"])

    def source(self) -> DataFrame:
        return count_by_key(self.lines().select(explode_words("line")), "word")


class DailyMovieCounts(StreamingAggregationJob):
    """Count and average each movie's ratings per UTC day of event time as feed files arrive."""

    @cached_property
    def results(self) -> VersionedTable:
        schema = "rated_on date, movie_id bigint, n bigint, mean_rating double"
        return self.table("daily_counts", schema, ["rated_on", "movie_id"])

    def source(self) -> DataFrame:
        feed = ratings.parse_feed(self.lines().withColumnRenamed("origin", "line_no"))
        return (
            feed.rows.dropna(subset=["rated_at"])
            .groupBy(utc_day(col("rated_at")).alias("rated_on"), "movie_id")
            .agg(expr("count(*) AS n"), expr("avg(rating) AS mean_rating"))
        )


class PopularMovies(StreamingAggregationJob):
    """Maintain the top k movies by rating count, with titles, as ratings files arrive."""

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        data_dir: str,
        k: int = 10,
        max_files: int | None = None,
    ):
        super().__init__(spark, inbox, output_dir, max_files)
        self._titles = read_titles(spark, data_dir)
        self._k = k

    @cached_property
    def results(self) -> VersionedTable:
        return self.table(
            "chart", "place int, movie_id bigint, title string, n bigint", ["place"]
        )

    def source(self) -> DataFrame:
        ratings_df = self.reader().csv(
            self.inbox, ratings.FILE_SCHEMA, **ratings.FILE_OPTIONS
        )
        return count_by_key(ratings_df.dropna(subset=["movie_id"]), "movie_id")

    def changes(self, batch_df: DataFrame) -> DataFrame:
        # Counts never decrease, so a movie can enter the top k only in a batch that updates it.
        candidates_df = batch_df.unionByName(
            self.results.read().select("movie_id", "n")
        )
        counts_df = candidates_df.groupBy("movie_id").agg(expr("max(n) AS n"))
        top_movies_df = top_k(counts_df, [desc("n"), "movie_id"], self._k)
        return join_labels(top_movies_df, self._titles, "movie_id", self._k)

    def result(self) -> DataFrame:
        return super().result().orderBy("place")
