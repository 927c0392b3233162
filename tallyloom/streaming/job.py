"""Shared streaming infrastructure: file source, checkpoint recovery and exactly-once writes."""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tallyloom.operators.ranking import sum_by_key
from tallyloom.sources.lines import file_order_key
from tallyloom.sources.scratch import materialize, scratch_scope
from tallyloom.stores.versioned import VersionedTable


class StreamJob(ABC):
    """Base class for jobs that watch `inbox` and update tables in `output_dir` per micro-batch.

    Spark's checkpoint, also in `output_dir`, records which files belong to each batch, and table
    commits are idempotent. Restarting a job on the same directories therefore neither loses nor
    double-counts rows. Files must be added to `inbox` atomically, for example by a rename.
    """

    output_mode = "append"

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        output_dir: str,
        max_files: int | None = None,
    ):
        self.spark = spark
        self.inbox = inbox
        self.output_dir = output_dir
        self.max_files = max_files

    @abstractmethod
    def source(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to `update`."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        """Commit one micro-batch to the tables. The same batch is replayed after a failure.

        If table A is read to compute the changes to table B, commit B before A.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '30 seconds', or else `availableNow`."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.source()
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self._process)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start().awaitTermination()

    def reader(self) -> DataStreamReader:
        """Return a recursive file stream reader limited to `max_files` files per micro-batch."""
        reader = self.spark.readStream.option("recursiveFileLookup", True)
        return (
            reader.option("maxFilesPerTrigger", self.max_files)
            if self.max_files
            else reader
        )

    def lines(self) -> DataFrame:
        """Stream input text as `line`, with the `origin` metadata that `with_file_order` needs."""
        return (
            self.reader()
            .text(self.inbox)
            .selectExpr("_metadata AS origin", "value AS line")
        )

    def table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> VersionedTable:
        """Return the named versioned table under this job's output directory."""
        return VersionedTable(
            self.spark, f"{self.output_dir}/{name}", schema, keys, order
        )

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.update(batch_df, f"batch-{batch_id}")


def with_file_order(df: DataFrame) -> DataFrame:
    """Return each `line` with a `line_no` sort key that includes its file's `modified` time."""
    line_no = file_order_key("origin").withField(
        "modified", df["origin.file_modification_time"]
    )
    return df.select(line_no.alias("line_no"), "line")


def upsert_running_totals(
    table: VersionedTable, deltas_df: DataFrame, key: str, batch_name: str
) -> None:
    """Add deltas to a table of running totals, upserting only the affected keys."""
    deltas_df = materialize(sum_by_key(deltas_df, key))
    stored_df = table.read(only=deltas_df.select(key))
    table.commit(sum_by_key(deltas_df.unionByName(stored_df), key), batch_name)
