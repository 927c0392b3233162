"""Views of the co-appearance network.

`adjacency` holds the parsed adjacency lists: hero_id and neighbours. A directed *edge* runs from a
row's hero_id, `src`, to one of its neighbours, `dst`. *Undirected edges* (links) are deduplicated
and exclude self-loops.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tallyloom.operators.ranking import top_k


def edge_entries(adjacency: DataFrame) -> DataFrame:
    """Explode the adjacency lists into (src, dst) rows, keeping duplicates."""
    # With a plain explode, Spark would parse each line again just to see whether it has entries.
    entries = adjacency.selectExpr("hero_id AS src", "explode_outer(neighbours) AS dst")
    return entries.filter("dst IS NOT NULL")


def distinct_edges(adjacency: DataFrame) -> DataFrame:
    """Return the distinct (src, dst) edges."""
    return edge_entries(adjacency).distinct()


def edge_directions(adjacency: DataFrame) -> DataFrame:
    """Return `forward` and `backward` edge counts for each (src, dst) adjacent in either direction.

    Both directions are counted in a single aggregation on the unordered pair.
    """
    pair_counts = (
        edge_entries(adjacency)
        .groupBy(expr("least(src, dst) AS low"), expr("greatest(src, dst) AS high"))
        .agg(expr("count_if(src <= dst) AS up"), expr("count_if(src >= dst) AS down"))
    )
    both_directions = "stack(2, low, high, up, down, false, high, low, down, up, true)"
    return (
        pair_counts.selectExpr(
            f"{both_directions} AS (src, dst, forward, backward, mirrored)"
        )
        .filter("NOT (mirrored AND src = dst)")
        .drop("mirrored")
    )


def edge_table(adjacency: DataFrame) -> DataFrame:
    """Return each distinct edge with its occurrence count `n` and whether it is `mutual`."""
    edges = edge_directions(adjacency).filter("forward > 0")
    return edges.selectExpr("src", "dst", "forward AS n", "backward > 0 AS mutual")


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges with src < dst, dropping self-loops."""
    canonical_edges = edges.filter("src != dst").selectExpr(
        "least(src, dst) src", "greatest(src, dst) dst"
    )
    return canonical_edges.distinct()


def with_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"
    )


def distinct_heroes(adjacency: DataFrame) -> DataFrame:
    """Return each distinct hero_id that appears as a source or a neighbour."""
    return adjacency.selectExpr(
        "explode(concat(array(hero_id), neighbours)) hero_id"
    ).distinct()


def degrees(adjacency: DataFrame) -> DataFrame:
    """Count the neighbour entries, as `connections`, of each hero with an adjacency list."""
    return adjacency.groupBy("hero_id").agg(
        expr("sum(size(neighbours)) AS connections")
    )


def top_hubs(adjacency: DataFrame, k: int) -> DataFrame:
    """Return place, hero_id and connections of the top `k` heroes by degree, lower id first on ties."""
    return top_k(degrees(adjacency), [desc("connections"), "hero_id"], k)


def preferred_names(names: DataFrame) -> DataFrame:
    """Return one hero_name per hero_id, choosing the first in code point order."""
    return names.groupBy("hero_id").agg(expr("min(hero_name) AS hero_name"))
