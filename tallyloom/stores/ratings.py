"""Persistent store of the latest rating for each user and movie."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.ranking import latest_by_key
from tallyloom.sources.scratch import materialize
from tallyloom.stores.versioned import VersionedTable

_KEY_COLUMNS = ["user_id", "movie_id"]
_ARRIVAL_TYPE = "struct<modified: timestamp, file: string>"
_NULL_ARRIVAL_EXPR = f"CAST(NULL AS {_ARRIVAL_TYPE}) AS arrival"


class LatestRatingsStore:
    """A persistent table with the latest rating for each user and movie.

    `outcome` records a rating's origin: 'kept' from the initial load, 'updated' by the feed,
    or 'inserted' by the feed for a key that was not in the initial load.
    """

    SCHEMA = (
        "user_id bigint, movie_id bigint, rating double, rated_at bigint, outcome string, "
        f"arrival {_ARRIVAL_TYPE}"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, self.SCHEMA, _KEY_COLUMNS)

    def read(self) -> DataFrame:
        """Return the current ratings."""
        return self._table.read().drop("arrival")

    def load(self, ratings: DataFrame) -> None:
        """Run the initial load from typed ratings. Does nothing if the table has any commits."""
        if self._table.deliveries():
            return
        latest_df = latest_by_key(
            ratings.dropna(subset=[*_KEY_COLUMNS, "rating"]),
            _KEY_COLUMNS,
            ["rated_at", "line_no"],
        )
        initial_df = latest_df.selectExpr(
            *_KEY_COLUMNS,
            "double(rating) AS rating",
            "rated_at",
            "'kept' AS outcome",
            _NULL_ARRIVAL_EXPR,
        )
        self._table.commit(initial_df, "initial load")

    def changes(self, feed: DataFrame) -> DataFrame:
        """Return the feed ratings to upsert, each with the previous rating in `replaces`.

        The latest `rated_at` takes precedence, with null treated as the earliest. Ties go to the
        later `arrival` (file modification time and path), if the feed provides it, and then to the
        later line or batch.
        """
        if "arrival" not in feed.columns:
            feed = feed.selectExpr("*", _NULL_ARRIVAL_EXPR)
        latest_df = latest_by_key(
            feed, _KEY_COLUMNS, ["rated_at", "arrival", "line_no"]
        )
        incoming_df = materialize(latest_df.drop("line_no"))
        existing_df = self._table.read(
            only=incoming_df.select(*_KEY_COLUMNS)
        ).selectExpr(
            *_KEY_COLUMNS,
            "rating AS replaces",
            "struct(rated_at, arrival) AS since",
            "outcome AS origin",
        )
        return (
            incoming_df.join(existing_df, _KEY_COLUMNS, "left")
            .filter("since IS NULL OR struct(rated_at, arrival) >= since")
            .selectExpr(
                *_KEY_COLUMNS,
                "rating",
                "rated_at",
                "if(origin IN ('kept', 'updated'), 'updated', 'inserted') AS outcome",
                "arrival",
                "replaces",
            )
        )

    def apply(self, changes: DataFrame, batch_id: str) -> None:
        """Upsert the result of `changes`. Idempotent per batch ID."""
        self._table.commit(changes.drop("replaces"), batch_id)
