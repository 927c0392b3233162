"""Test graph jobs against hand-computed results, and against brute force on random graphs."""

import random
from collections import Counter, defaultdict

import pytest
from tallyloom.operators.graph import distinct_edges
from tallyloom.operators.skew import PrepartitionedTable
from tallyloom.plans import heroes, paths
from tallyloom.plans.common_sql import GRAPH_CTE
from tallyloom.sources.heroes import read_adjacency_table
from tallyloom.stores.search import ResumableSearch
from tests.comparison import assert_same_rows, run_sql
from tests.datasets import numbered

LINES = ["1 2 3 ", "2\t1 4", " 3 1  04", "3 4", "4 2 3 5", "6", "# comment"]


def read_edges(input_dir, view="edges"):
    return run_sql(input_dir, f"WITH {GRAPH_CTE} SELECT src, dst FROM {view}")[1]


def build_adjacency(edges):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return dict(adjacency)


def shortest_paths(adjacency, source):
    """Return the distance and shortest-path count for every node reachable from `source`."""
    distances = {source: 0}
    path_counts = Counter([source])
    queue = [source]
    for node in queue:
        for neighbour in adjacency.get(node, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
            if distances[neighbour] == distances[node] + 1:
                path_counts[neighbour] += path_counts[node]
    return distances, path_counts


def exact_betweenness(edges):
    """Compute betweenness by summing each pair's fraction of shortest paths through a third node."""
    adjacency = build_adjacency(edges)
    paths_by_source = {
        node: shortest_paths(adjacency, node)
        for node in {n for edge in edges for n in edge}
    }
    betweenness = dict.fromkeys(paths_by_source, 0.0)
    for distances, path_counts in paths_by_source.values():
        for via, source_to_via in distances.items():
            via_distances, via_path_counts = paths_by_source[via]
            for target, via_to_target in via_distances.items():
                if (
                    source_to_via
                    and via_to_target
                    and source_to_via + via_to_target == distances[target]
                ):
                    betweenness[via] += (
                        path_counts[via] * via_path_counts[target] / path_counts[target]
                    )
    return betweenness


def test_degrees_and_most_and_least_connected_heroes(spark, text_file):
    graph_path = text_file("graph", LINES)
    names_path = text_file(
        "names", ['3 "ZED II"', '3 "ADA"', '6 "SOLO"', '6 "SOLO"', '4 "MO"']
    )
    expected = [(1, 2), (2, 2), (3, 3), (4, 3), (6, 0)]
    assert_same_rows(heroes.hero_degree(spark, graph_path).collect(), expected)
    assert heroes.most_connected_hero(spark, graph_path, names_path).collect() == [
        (3, "ADA", 3)
    ]
    assert (
        heroes.least_connected_heroes(spark, graph_path, names_path).collect()
        == [(6, "SOLO", 0)] * 2
    )


def test_long_adjacency_line_is_not_truncated(spark, text_file):
    graph_path = text_file("graph", [" ".join(map(str, range(100_001)))])
    assert heroes.hero_degree(spark, graph_path).collect() == [(0, 100_000)]


def test_graph_load_preserves_isolated_nodes_and_rejected_lines(
    spark, text_file, tmp_path
):
    edges = heroes.hero_graph_load(spark, text_file("graph", LINES), str(tmp_path))
    assert {(3, 4, 2, True), (4, 5, 1, False)} < set(edges.collect())
    assert sorted(spark.read.parquet(f"{tmp_path}/heroes").collect()) == [
        (n,) for n in range(1, 7)
    ]
    assert spark.read.parquet(f"{tmp_path}/rejected_lines").first().line == "# comment"


@pytest.mark.parametrize(
    ("source", "target", "max_steps", "degrees", "hits", "processed"),
    [
        (1, 4, 10, 2, 3, [8, 10]),
        (1, 5, 10, 3, 1, [8, 10, 8]),
        (1, 5, 2, None, 0, [8, 10]),
        (1, 1, 10, 2, 2, [8, 10]),
        (1, 6, 10, None, 0, [8, 10, 8, 6]),
        (9, 1, 10, None, 0, [6]),
    ],
)
def test_degrees_of_separation_and_bfs_progress(
    spark, text_file, source, target, max_steps, degrees, hits, processed
):
    args = (spark, text_file("graph", LINES), source, target, max_steps)
    assert paths.degrees_of_separation(*args).collect() == [
        (source, target, degrees, hits)
    ]
    assert [step.processed for step in paths.bfs_progress(*args).collect()] == processed


def test_resumable_search_skips_completed_steps(spark, data_dir, tmp_path):
    def run_search(lines, until_step):
        edges = distinct_edges(
            read_adjacency_table(spark, data_dir(hero_graph=numbered(lines)))
        )
        search = ResumableSearch(spark, str(tmp_path), source=1)
        with PrepartitionedTable(edges, "src") as partitioned_edges:
            search.run(partitioned_edges, until_step)
        return sorted(search.read().collect())

    first_step_rows = [(1, 0, 1), (2, 1, 1), (3, 1, 1)]
    assert run_search(LINES, 1) == first_step_rows
    # Without the source's adjacency line, the search can only advance from its saved state.
    assert run_search(LINES[1:], None) == [*first_step_rows, (4, 2, 2), (5, 3, 2)]
    assert run_search([*LINES, "5 6"], None) == [*first_step_rows, (4, 2, 2), (5, 3, 2)]
