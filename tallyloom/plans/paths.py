"""Single-source shortest path jobs on the hero graph. Edges are treated as directed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from tallyloom.operators.graph import distinct_edges, edge_entries, preferred_names
from tallyloom.operators.ranking import sum_by_key, count_by_key, join_labels
from tallyloom.operators.skew import PrepartitionedTable
from tallyloom.operators.traversal import search, search_levels, single_source
from tallyloom.sources.heroes import (
    read_adjacency,
    read_adjacency_checkpointed,
    read_adjacency_table,
)
from tallyloom.sources.outputs import resolve_output_dir, write_table
from tallyloom.sources.tables import read_table
from tallyloom.stores.search import ResumableSearch

# Default source hero, target hero and maximum BFS depth.
DEFAULT_SOURCE = 5306
DEFAULT_TARGET = 14
MAX_STEPS = 10
# Sentinel distance for unvisited heroes in the BFS state.
UNREACHED_DISTANCE = 9999


def _bfs_distances(
    adjacency: DataFrame, source: int, max_steps: int, target: int | None = None
) -> DataFrame:
    frontier = single_source(adjacency.sparkSession, source)
    return search(distinct_edges(adjacency), frontier, max_steps, target=target)


def bfs_distances(
    spark: SparkSession,
    graph_path: str,
    source: int = DEFAULT_SOURCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Read adjacency files and compute shortest distances from `source`, up to `max_steps`."""
    return _bfs_distances(read_adjacency(spark, graph_path).rows, source, max_steps)


def _bfs_iteration_stats(
    adjacency: DataFrame, source: int, target: int, max_steps: int
) -> DataFrame:
    """Return the `processed` record count and target `hits` for each BFS iteration.

    Each iteration traverses all outgoing edges of the frontier, including duplicates. `processed`
    counts those edges plus the state rows: the adjacency lines in the first iteration, then one row
    per hero that has an adjacency line or has been visited. The output ends at the first hit. If
    the source equals the target, that is the iteration that completes the shortest cycle.
    """
    hero_stats = adjacency.groupBy("hero_id").agg(
        expr("count(*) AS lines"),
        expr("sum(size(neighbours)) AS edges"),
        expr(
            f"sum(size(neighbours) - size(array_remove(neighbours, {target:d}L))) AS hits"
        ),
    )
    level_stats = (
        hero_stats.join(
            _bfs_distances(adjacency, source, max_steps, target), "hero_id", "full"
        )
        .groupBy(expr("distance + 1 AS iteration"))
        .agg(
            expr("count(lines) AS heads"),
            expr("count_if(lines IS NULL) AS lineless"),
            *(
                expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("lines", "edges", "hits")
            ),
        )
    )
    # These windows see only one row per iteration, plus one for all unvisited heroes.
    state_rows_expr = """if(iteration = 1, sum(lines) OVER (),
        sum(heads) OVER () + sum(lineless) OVER (ORDER BY iteration NULLS LAST))"""
    first_hit_expr = "min(if(hits > 0, iteration, NULL)) OVER ()"
    iteration_stats = level_stats.selectExpr(
        "iteration",
        f"edges + {state_rows_expr} AS processed",
        "hits",
        f"least({first_hit_expr}, {max_steps:d}) AS last",
    )
    return iteration_stats.filter("iteration <= last").drop("last").orderBy("iteration")


def bfs_progress(
    spark: SparkSession,
    graph_path: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Report the number of records processed and target hits for each BFS iteration."""
    return _bfs_iteration_stats(
        read_adjacency_checkpointed(spark, graph_path).rows, source, target, max_steps
    )


def degrees_of_separation(
    spark: SparkSession,
    graph_path: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    max_steps: int = MAX_STEPS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the distance between two heroes and how many edges reach the target at that depth.

    If the target is not reached, `degrees` is null and `hits` is 0. Malformed lines are written to
    `rejected_lines`.
    """
    graph = read_adjacency_checkpointed(spark, graph_path)
    write_table(graph.rejected, resolve_output_dir(spark, output_dir), "rejected_lines")
    incoming_edges = edge_entries(graph.rows).filter(col("dst") == target)
    expanded = _bfs_distances(graph.rows, source, max_steps, target).filter(
        f"distance < {max_steps:d}"
    )
    hits = count_by_key(incoming_edges, expr("src AS hero_id")).join(
        expanded, "hero_id"
    )
    return sum_by_key(hits.drop("hero_id"), "distance").selectExpr(
        f"{source:d}L AS source_id",
        f"{target:d}L AS target_id",
        "min(distance) + 1 AS degrees",
        "coalesce(min_by(n, distance), 0) AS hits",
    )


def bfs_round_state(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    after_steps: int = 2,
) -> DataFrame:
    """Return each hero's merged adjacency list, distance and colour after `after_steps` BFS steps.

    BLACK heroes have been expanded, GRAY heroes are on the frontier, and WHITE heroes are
    unvisited. Each row holds a full adjacency list; use `hero_graph_load` for one row per edge.
    """
    adjacency = read_adjacency_table(spark, data_dir)
    adjacency_lists = adjacency.groupBy("hero_id").agg(
        expr("sort_array(flatten(collect_list(neighbours))) AS neighbours")
    )
    colour_expr = f"""CASE WHEN distance < {after_steps:d} THEN 'BLACK'
        WHEN distance = {after_steps:d} THEN 'GRAY' ELSE 'WHITE' END"""
    return adjacency_lists.join(
        _bfs_distances(adjacency, source, after_steps), "hero_id", "full"
    ).selectExpr(
        "hero_id",
        "coalesce(neighbours, array()) AS neighbours",
        f"coalesce(distance, {UNREACHED_DISTANCE}) AS distance",
        f"{colour_expr} AS colour",
    )


def bfs_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source: int = DEFAULT_SOURCE,
    pause_after: int = 3,
) -> DataFrame:
    """Run BFS from `source` for `pause_after` steps, then resume from saved state to completion.

    State is persisted in `search_state` and the result is written to `distances`. Rerunning with
    the same output directory skips completed steps.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    with PrepartitionedTable(
        distinct_edges(read_adjacency_table(spark, data_dir)), "src"
    ) as edges:
        for until_step in (pause_after, None):
            resumable_search = ResumableSearch(
                spark, f"{output_dir}/search_state", source
            )
            resumable_search.run(edges, until_step)
    return write_table(resumable_search.read(), output_dir, "distances")


def shortest_hero_path(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    target: int = DEFAULT_TARGET,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Return one shortest path with hero names, breaking ties by lowest predecessor ID."""
    frontier = single_source(spark, source, f"{source:d}L AS previous")
    edges = distinct_edges(read_adjacency_table(spark, data_dir))
    max_depth = 0 if source == target else max_steps
    *earlier_levels, last_level = search_levels(
        edges, frontier, max_depth, {"previous": "min(src)"}, target
    )
    # Backtrack from the target one level at a time, accumulating the path in at most one row.
    partial_path = last_level.filter(col("hero_id") == target).selectExpr(
        "previous", "array(hero_id) AS ids"
    )
    for level in reversed(earlier_levels):
        partial_path = level.join(
            broadcast(partial_path.toDF("hero_id", "ids")), "hero_id"
        ).selectExpr("previous", "array_prepend(ids, hero_id) AS ids")
    path = partial_path.selectExpr("posexplode(ids) AS (place, hero_id)")
    names = preferred_names(read_table(spark, data_dir, "hero_names"))
    with_names = join_labels(path, names, "hero_id", max_depth + 1)
    return with_names.selectExpr("place AS step", "hero_id", "hero_name")


def shortest_path_counts(
    spark: SparkSession,
    data_dir: str,
    source: int = DEFAULT_SOURCE,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Count the distinct shortest paths from `source` to each hero within `max_steps`."""
    frontier = single_source(spark, source, "1L AS paths", "0L AS predecessors")
    edges = distinct_edges(read_adjacency_table(spark, data_dir))
    return search(
        edges, frontier, max_steps, {"paths": "sum(paths)", "predecessors": "count(*)"}
    )
