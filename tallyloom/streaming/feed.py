"""Streaming jobs for the `::`-delimited feed. Their state is unbounded, so it is kept in tables."""

from functools import cached_property

from pyspark.sql import DataFrame

from tallyloom.operators.sessions import session_changes, build_partial_sessions
from tallyloom.sources.ratings import parse_feed
from tallyloom.sources.scratch import checkpoint, materialize
from tallyloom.stores.ratings import LatestRatingsStore
from tallyloom.stores.versioned import VersionedTable
from tallyloom.streaming.job import StreamJob, upsert_running_totals, with_file_order

SESSION_GAP_SECONDS = 1800


class FeedIngest(StreamJob):
    """Append feed events to a typed table, dropping duplicates no matter how late they arrive.

    Malformed lines are written to the `rejected_lines` table.
    """

    @cached_property
    def _events(self) -> VersionedTable:
        schema = "user_id bigint, movie_id bigint, rating double, rated_at bigint"
        return self.table("events", schema, order=["user_id", "movie_id"])

    @cached_property
    def _rejected(self) -> VersionedTable:
        return self.table("rejected_lines", "file string, line string, status string")

    def source(self) -> DataFrame:
        return self.lines()

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        feed = parse_feed(with_file_order(batch_df))
        self._rejected.commit(
            feed.rejected.select("line_no.file", "line", "status"), batch_name
        )
        incoming_df = materialize(feed.rows.drop("line_no").distinct())
        stored_df = self._events.read(only=incoming_df.select("user_id", "movie_id"))
        self._events.commit(
            incoming_df.subtract(stored_df.select(incoming_df.columns)), batch_name
        )

    def result(self) -> DataFrame:
        return self._events.read()

    def rejected(self) -> DataFrame:
        """Return the lines rejected so far, with their source file and rejection reason."""
        return self._rejected.read()


class RatingHistogram(StreamJob):
    """Maintain a histogram of the latest ratings as users add and update them.

    Timestamp ties go to the later file, ordered by modification time and then by path, whether or
    not the files arrive in the same micro-batch.
    """

    @cached_property
    def _standing(self) -> LatestRatingsStore:
        return LatestRatingsStore(self.spark, f"{self.output_dir}/standing_ratings")

    @cached_property
    def _histogram(self) -> VersionedTable:
        return self.table("histogram", "rating double, n bigint", ["rating"])

    def source(self) -> DataFrame:
        return self.lines()

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        feed_df = parse_feed(with_file_order(batch_df)).rows
        feed_df = feed_df.selectExpr(
            "*", "struct(line_no.modified, line_no.file) AS arrival"
        )
        changes_df = checkpoint(self._standing.changes(feed_df))
        deltas_df = changes_df.selectExpr(
            "stack(2, rating, 1L, replaces, -1L) AS (rating, n)"
        ).dropna()
        upsert_running_totals(self._histogram, deltas_df, "rating", batch_name)
        self._standing.apply(changes_df, batch_name)

    def result(self) -> DataFrame:
        return self._histogram.read().filter("n > 0")


class RatingSessions(StreamJob):
    """Sessionize each user's incoming ratings using a 30-minute inactivity gap.

    A late event may extend a stored session or merge two sessions. Each micro-batch writes only
    the sessions close in time to its events.
    """

    @cached_property
    def _sessions(self) -> VersionedTable:
        schema = "user_id bigint, started_at bigint, ended_at bigint, n bigint"
        return self.table("sessions", schema, ["user_id", "started_at"])

    def source(self) -> DataFrame:
        return self.lines()

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        ratings_df = parse_feed(with_file_order(batch_df)).rows
        incoming_df = materialize(
            build_partial_sessions(ratings_df, SESSION_GAP_SECONDS)
        )
        stored_df = self._sessions.read(only=incoming_df.select("user_id"))
        self._sessions.commit(
            session_changes(stored_df, incoming_df, SESSION_GAP_SECONDS), batch_name
        )

    def result(self) -> DataFrame:
        return self._sessions.read().filter("n > 0")
