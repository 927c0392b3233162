"""Incremental degree counts for the hero graph."""

from functools import cached_property

from pyspark.sql import DataFrame

from tallyloom.operators.graph import distinct_edges
from tallyloom.sources.heroes import parse_adjacency
from tallyloom.sources.scratch import checkpoint, materialize
from tallyloom.stores.versioned import VersionedTable
from tallyloom.streaming.job import StreamJob, upsert_running_totals


class HeroDegree(StreamJob):
    """Maintain each hero's connection and distinct partner counts as adjacency files arrive."""

    @cached_property
    def _edges(self) -> VersionedTable:
        return self.table("edges", "src bigint, dst bigint", order=["src", "dst"])

    @cached_property
    def _degrees(self) -> VersionedTable:
        schema = "hero_id bigint, connections bigint, partners bigint"
        return self.table("degrees", schema, ["hero_id"])

    def source(self) -> DataFrame:
        return parse_adjacency(self.lines()).rows

    def update(self, batch_df: DataFrame, batch_name: str) -> None:
        incoming_df = materialize(distinct_edges(batch_df).filter("src != dst"))
        new_edges_df = checkpoint(
            incoming_df.join(
                self._edges.read(only=incoming_df), ["src", "dst"], "left_anti"
            )
        )
        connections_df = batch_df.selectExpr(
            "hero_id", "size(neighbours) connections", "0 partners"
        )
        partners_df = new_edges_df.selectExpr(
            "src AS hero_id", "0 AS connections", "1 AS partners"
        )
        upsert_running_totals(
            self._degrees,
            connections_df.unionByName(partners_df),
            "hero_id",
            batch_name,
        )
        self._edges.commit(new_edges_df, batch_name)

    def result(self) -> DataFrame:
        return self._degrees.read()
