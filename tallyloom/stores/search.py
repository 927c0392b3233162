"""Persistent state for a long-running breadth-first search."""

from pyspark.sql import DataFrame, SparkSession

from tallyloom.operators.skew import PrepartitionedTable
from tallyloom.operators.traversal import Search, single_source
from tallyloom.stores.versioned import VersionedTable


class ResumableSearch:
    """A single-source search that commits each completed step so a later run can resume."""

    SCHEMA = "hero_id bigint, distance int, found_in_run int"

    def __init__(self, spark: SparkSession, path: str, source: int):
        self._start = single_source(spark, source, "0 AS distance", "1 AS found_in_run")
        self._table = VersionedTable(spark, f"{path}/from_{source}", self.SCHEMA)

    def read(self) -> DataFrame:
        """Return the heroes visited so far, with their distance and the run that found them."""
        return self._table.read()

    def run(self, edges: PrepartitionedTable, until_step: int | None = None) -> None:
        """Resume from the last committed step, stopping at `until_step` or an empty frontier."""
        self._table.commit(self._start, "0")
        last_run_expr = "coalesce(max(found_in_run) FILTER (WHERE distance > 0), 0)"
        (run_number,) = self.read().selectExpr(f"{last_run_expr} + 1").first()
        search = Search(edges, self.read().drop("found_in_run"))
        # The final, empty frontier is also committed, which marks the search as finished.
        is_finished = str(search.step + 1) in self._table.deliveries()
        while not is_finished and search.goes_on(until_step):
            frontier = search.advance().selectExpr("*", f"{run_number} AS found_in_run")
            self._table.commit(frontier, str(search.step))
