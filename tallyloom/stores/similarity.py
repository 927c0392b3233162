"""Incrementally maintained similarity sums for all movie pairs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tallyloom.operators.cooccurrence import PAIR
from tallyloom.operators.similarity import (
    CELL_SCHEMA,
    MOMENT_TERMS,
    pair_sum_deltas,
    aggregate_rating_cells,
    cosine_score,
)
from tallyloom.sources.scratch import checkpoint
from tallyloom.stores.versioned import VersionedTable


def _aggregate_pair_sums(sums: DataFrame) -> DataFrame:
    """Aggregate by pair, with its last batch number (`delivery`) and prior strength (`earlier`)."""
    return sums.groupBy(*PAIR).agg(
        *(F.sum(name).alias(name) for name in MOMENT_TERMS),
        expr("max(delivery) AS delivery"),
        expr("sum(strength) - max_by(strength - earlier, delivery) AS earlier"),
    )


class PairScoreStore:
    """Persistent similarity sums for all movie pairs, updated one batch at a time.

    The sums are additive, so a batch is paired only with itself and its users' existing ratings,
    then appended as a delta layer without reading or shuffling any stored pairs. Layers are
    aggregated on read, and merged permanently when the table is compacted.
    """

    SCHEMA = (
        "movie1 bigint, movie2 bigint, strength bigint, sum_xy double, sum_xx double, "
        "sum_yy double, delivery int, earlier bigint"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._cells = VersionedTable(
            spark, f"{path}/cells", CELL_SCHEMA, order=["user_id"]
        )
        self._sums = VersionedTable(
            spark, f"{path}/layers", self.SCHEMA, combine=_aggregate_pair_sums
        )
        if len(self._cells.deliveries()) > len(self._sums.deliveries()):
            raise ValueError(
                f"{path} holds ratings but not their layers of sums; use a new folder"
            )

    def deliveries(self) -> list[str]:
        """Return the IDs of the batches merged so far, oldest first."""
        return self._cells.deliveries()

    def read(self, min_strength: int = 0) -> DataFrame:
        """Return each pair's score, num_pairs and `old_pairs` (the count before the last batch).

        Only pairs with num_pairs above `min_strength` are returned. Such a pair must exceed
        `min_strength` divided by the layer count in at least one layer, so the many low-count pairs
        can be pruned before the shuffle.
        """
        layers, candidates = self._sums.layers(), None
        if 1 < len(layers) <= min_strength:
            is_candidate = col("strength") > min_strength // len(layers)
            candidates = (
                reduce(DataFrame.union, layers).filter(is_candidate).select(*PAIR)
            )
        sums = self._sums.read(only=candidates).filter(col("strength") > min_strength)
        old_pairs_expr = f"if(delivery = {len(self._sums.deliveries())}, earlier, strength) AS old_pairs"
        return sums.select(
            *PAIR, cosine_score(), expr("strength AS num_pairs"), expr(old_pairs_expr)
        )

    def merge(self, ratings: DataFrame, batch_id: str) -> None:
        """Merge a batch of ratings. Idempotent per batch ID."""
        merged_batch_ids = self.deliveries()
        if batch_id in merged_batch_ids:
            return
        incoming_df = checkpoint(
            aggregate_rating_cells(ratings.dropna(subset=["rating"]))
        )
        existing_df = (
            self._cells.read(only=incoming_df.select("user_id"))
            if merged_batch_ids
            else None
        )
        sums = pair_sum_deltas(incoming_df, existing_df)
        layer = sums.selectExpr(
            "*", f"{len(merged_batch_ids) + 1} AS delivery", "0L AS earlier"
        )
        # Commit the cells last: after a failure in between, the retry skips the committed sums.
        self._sums.commit(layer, batch_id)
        self._cells.commit(incoming_df, batch_id)
