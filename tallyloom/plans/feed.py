"""Jobs that ingest the raw ratings feed and upsert it into the ratings store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyloom.sources.outputs import resolve_output_dir, write_table
from tallyloom.sources.ratings import read_feed_table
from tallyloom.sources.tables import read_table
from tallyloom.stores.ratings import LatestRatingsStore
from tallyloom.stores.versioned import VersionedTable, compute_fingerprint


def rating_feed_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw feed into `feed_ratings` and `quarantine`, and return each line's status."""
    output_dir = resolve_output_dir(spark, output_dir)
    feed = read_feed_table(spark, data_dir)
    valid = write_table(feed.rows, output_dir, "feed_ratings").withColumn(
        "status", lit("ok")
    )
    rejected = write_table(feed.rejected, output_dir, "quarantine")
    validation_results = valid.unionByName(rejected, allowMissingColumns=True)
    return validation_results.select(
        "line_no", "status", "user_id", "movie_id", "rating", "rated_at"
    )


def ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the raw feed into the ratings store, keeping the latest rating per user and movie.

    The first run initialises `standing_ratings` from the ratings table. Later runs with the same
    output directory merge new feeds and use a content fingerprint to skip those already applied.
    Malformed lines are written to `rejected_lines`.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    store = LatestRatingsStore(spark, f"{output_dir}/standing_ratings")
    store.load(read_table(spark, data_dir, "ratings"))
    feed = read_feed_table(spark, data_dir)
    batch_id = compute_fingerprint(read_table(spark, data_dir, "rating_lines"))
    rejected_table = VersionedTable(
        spark, f"{output_dir}/rejected_lines", feed.rejected.schema.toDDL()
    )
    rejected_table.commit(feed.rejected, batch_id)
    store.apply(store.changes(feed.rows), batch_id)
    return store.read()
