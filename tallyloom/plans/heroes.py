"""Ingestion, data quality checks and degree statistics for the hero co-appearance graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallyloom.operators.graph import (
    degrees,
    edge_table,
    distinct_heroes,
    top_hubs,
    preferred_names,
)
from tallyloom.operators.ranking import join_labels, rows_at_minimum
from tallyloom.sources.heroes import (
    read_adjacency,
    read_adjacency_checkpointed,
    read_hero_names,
    read_adjacency_table,
)
from tallyloom.sources.outputs import resolve_output_dir, write_table
from tallyloom.sources.scratch import checkpoint
from tallyloom.sources.tables import read_table

# Maps each audit issue to a SQL predicate over the graph flags and names aggregated per hero ID.
AUDIT_CHECKS = {
    "no_line": "in_graph AND NOT heads_line",
    "self_reference": "has_loop",
    "repeated_edge": "has_repeat",
    "one_way": "has_one_way",
    "unnamed": "in_graph AND first_name IS NULL",
    "several_names": "in_graph AND first_name != last_name",
    "unused_name": "in_graph IS NULL",
}


def hero_degree(spark: SparkSession, graph_path: str) -> DataFrame:
    """Compute each hero's degree across all adjacency lines, including duplicate edges."""
    return degrees(read_adjacency(spark, graph_path).rows)


def most_connected_hero(
    spark: SparkSession, graph_path: str, names_path: str
) -> DataFrame:
    """Return the hero with the highest degree, from adjacency and name files."""
    top_hero = top_hubs(read_adjacency(spark, graph_path).rows, 1)
    names = preferred_names(read_hero_names(spark, names_path))
    return join_labels(top_hero, names, "hero_id", 1).select(
        "hero_id", "hero_name", "connections"
    )


def least_connected_heroes(
    spark: SparkSession, graph_path: str, names_path: str
) -> DataFrame:
    """Return all heroes tied for the lowest degree, from adjacency and name files."""
    min_degree_heroes = rows_at_minimum(
        checkpoint(hero_degree(spark, graph_path)), "connections"
    )
    with_names = min_degree_heroes.join(read_hero_names(spark, names_path), "hero_id")
    return with_names.select("hero_id", "hero_name", "connections")


def hero_degree_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degrees by splitting on single spaces, to reconcile with reports that do the same.

    Lines are not validated, the hero ID stays a string, and a trailing space counts as an edge.
    """
    return (
        read_table(spark, data_dir, "hero_graph")
        .dropna(subset=["line"])
        .selectExpr("split(line, ' ') AS pieces")
        .groupBy(expr("pieces[0] AS head"))
        .agg(expr("sum(size(pieces) - 1) AS connections"))
    )


def hero_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hero count per degree and the fraction of heroes with at least that degree."""
    histogram = (
        degrees(read_adjacency_table(spark, data_dir)).groupBy("connections").count()
    )
    # E edges yield at most about sqrt(2E) distinct degrees, so the unpartitioned windows are small.
    share_expr = "sum(count) OVER (ORDER BY connections DESC) / sum(count) OVER ()"
    distribution = histogram.selectExpr(
        "connections", "count AS heroes", f"{share_expr} AS share_at_least"
    )
    return distribution.orderBy("connections")


def hero_graph_load(
    spark: SparkSession, graph_path: str, output_dir: str | None = None
) -> DataFrame:
    """Load adjacency files into `edges`, `heroes` and `rejected_lines`, and return the edges."""
    output_dir = resolve_output_dir(spark, output_dir)
    graph = read_adjacency_checkpointed(spark, graph_path)
    write_table(graph.rejected, output_dir, "rejected_lines")
    write_table(distinct_heroes(graph.rows), output_dir, "heroes")
    return write_table(edge_table(graph.rows), output_dir, "edges")


def hero_graph_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hero IDs with inconsistent adjacency lines or names, one row per issue."""
    adjacency = read_adjacency_table(spark, data_dir)
    # Emit a `dst` row only if there is no reverse edge; otherwise it already appears as a `src`.
    endpoints = edge_table(adjacency).selectExpr(
        "*", "posexplode(if(mutual, array(src), array(src, dst))) AS (side, hero_id)"
    )
    graph_flags = (
        endpoints.selectExpr(
            "hero_id", "side = 0 AS heads", "src = dst AS loop", "n", "mutual"
        )
        .unionByName(
            adjacency.selectExpr("hero_id", "true AS heads"), allowMissingColumns=True
        )
        .groupBy("hero_id")
        .agg(
            expr("true AS in_graph"),
            expr("any(heads) AS heads_line"),
            expr("any(loop) AS has_loop"),
            expr("any(heads AND n > 1) AS has_repeat"),
            expr("any(heads AND NOT mutual) AS has_one_way"),
        )
    )
    names = (
        read_table(spark, data_dir, "hero_names")
        .dropna(subset=["hero_id"])
        .groupBy("hero_id")
        .agg(expr("min(hero_name) AS first_name"), expr("max(hero_name) AS last_name"))
    )
    issue_exprs = ", ".join(
        f"if({predicate}, '{issue}', NULL)" for issue, predicate in AUDIT_CHECKS.items()
    )
    return (
        graph_flags.join(names, "hero_id", "full")
        .selectExpr("hero_id", f"explode(array({issue_exprs})) AS issue")
        .filter("issue IS NOT NULL")
    )
