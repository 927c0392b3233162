"""Write-ahead log tracking which lines of a growing table have been ingested for merging."""

from collections.abc import Collection, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tallyloom.sources.scratch import materialize, save_with_metrics
from tallyloom.stores.versioned import VersionedTable, compute_fingerprint


class LineLog:
    """A log that records each numbered line exactly once, regardless of how lines are batched.

    Lines are logged before they are merged, so the next run can finish an interrupted merge.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._table = VersionedTable(
            spark, path, f"{schema}, delivery string", order=["line_no"]
        )

    def admit(self, df: DataFrame, label: str) -> None:
        """Append the rows whose line_no is not yet logged, as a single batch.

        Raises ValueError if a logged line reappears with different content, since there is no way
        to tell which version is correct.
        """
        batch_id = f"{label} {compute_fingerprint(df)}"
        logged_batch_ids = self._table.deliveries()
        if batch_id not in logged_batch_ids:
            df = self._unseen(df) if logged_batch_ids else df
            self._table.commit(df.withColumn("delivery", lit(batch_id)), batch_id)

    def pending(
        self, merged_batch_ids: Collection[str]
    ) -> Iterator[tuple[DataFrame, str]]:
        """Yield the rows and ID of each logged batch not in `merged_batch_ids`, oldest first."""
        for batch_id in self._table.deliveries():
            if batch_id not in merged_batch_ids:
                yield self._table.read().filter(col("delivery") == batch_id).drop(
                    "delivery"
                ), batch_id

    def _unseen(self, df: DataFrame) -> DataFrame:
        row_struct = struct(*df.columns)
        logged_df = self._table.read(only=df.select("line_no"))
        joined_df = df.join(
            logged_df.select("line_no", row_struct.alias("logged")), "line_no", "left"
        )
        first_conflict = expr("min(if(logged IS NULL, NULL, line_no))")
        new_or_changed_df = joined_df.filter(~row_struct.eqNullSafe(col("logged")))
        new_df, _, metrics = save_with_metrics(
            new_or_changed_df, materialize, clash=first_conflict
        )
        if metrics["clash"] is not None:
            raise ValueError(
                f"line {metrics['clash']} was merged before with other content; "
                "import a further delivery with a first_line beyond the earlier ones"
            )
        return new_df.drop("logged")
