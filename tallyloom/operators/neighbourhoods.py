"""Neighbourhood overlap in graphs: triangle counting and Jaccard similarity joins."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyloom.operators.graph import with_reverse_edges
from tallyloom.operators.ordinals import row_number_by_key
from tallyloom.operators.ranking import count_by_key
from tallyloom.operators.skew import (
    broadcast_or_salted_join,
    broadcast_or_salted_joins,
    find_hot_keys,
    salted_join,
)
from tallyloom.sources.scratch import checkpoint, materialize, save_with_metrics

# Extend a prefix when its candidate pairs exceed this multiple of the entries the extension adds.
PREFIX_EXTENSION_RATIO = 4


def triangle_counts(edges: DataFrame) -> DataFrame:
    """Return hero_id, degree (`partners`) and `triangles` for each vertex of the undirected edges.

    Each edge is oriented toward its higher-degree endpoint. This bounds every out-degree by
    sqrt(2 * number of edges), even for hubs, and each triangle is found exactly once by
    intersecting two adjacency lists.
    """
    edges = checkpoint(edges)
    degrees, num_vertices, _ = save_with_metrics(
        count_by_key(with_reverse_edges(edges), "src")
    )
    lookups = {
        endpoint: degrees.toDF(endpoint, f"{endpoint}_n") for endpoint in ("src", "dst")
    }
    oriented_edges = broadcast_or_salted_joins(
        edges, lookups, size=num_vertices
    ).selectExpr(
        "if(src_n <= dst_n, src, dst) AS low", "if(src_n <= dst_n, dst, src) AS high"
    )
    adjacency = checkpoint(
        oriented_edges.groupBy("low").agg(expr("sort_array(collect_list(high)) above"))
    )
    candidates = adjacency.filter("size(above) > 1").selectExpr(
        "*", "explode(above) AS middle"
    )
    middle_adjacency = adjacency.toDF("middle", "beyond")
    joined = salted_join(
        candidates, middle_adjacency, "middle", find_hot_keys(candidates, "middle")
    )
    triangles = joined.selectExpr(
        "low", "middle", "explode(array_intersect(above, beyond)) AS top"
    )
    return (
        triangles.selectExpr(
            "explode(array(low, middle, top)) hero_id", "0L AS n", "1 AS triangle"
        )
        .union(degrees.selectExpr("src", "n", "0"))
        .groupBy("hero_id")
        .agg(expr("sum(n) AS partners"), expr("sum(triangle) AS triangles"))
    )


def _order_members_by_frequency(edges: DataFrame, min_size: int) -> DataFrame:
    """Rank the members of each neighbourhood of at least `min_size`, least frequent first.

    `size` is the neighbourhood size and `rest` is the length of the suffix starting at the member.
    """
    sizes = count_by_key(edges, "src").filter(col("n") >= min_size).toDF("src", "size")
    members = broadcast_or_salted_joins(
        edges, {"src": sizes, "dst": count_by_key(edges, "dst")}
    )
    ranked = checkpoint(
        members.selectExpr("src", "dst", "size", "struct(n, dst) AS rarity")
    )
    return row_number_by_key(ranked, "src", "rarity", "place").selectExpr(
        "src", "dst", "size", "size - place + 1 AS rest"
    )


def _candidate_pairs(
    members: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Generate candidate pairs (`small`, `src`) and their summed `sizes` by prefix filtering.

    A neighbourhood has one index entry per `key`, a possible prefix of its intersection with
    another. Prefixes start as one member. Frequent ones are extended by each possible next member.
    """
    # Lower the threshold slightly so that rounding errors cannot drop a valid candidate.
    threshold = min_jaccard * (1 - 1e-9)
    # Minimum overlap of two neighbourhoods, as a fraction of their summed sizes.
    overlap_ratio = threshold / (1 + threshold)
    max_prefix_length = max(math.ceil(2 * overlap_ratio * min_size), 1)
    larger_filter = f"most >= {threshold!r}D * size"
    smaller_filter = f"most >= {2 * overlap_ratio!r}D * size"

    def generate_candidates(entries: DataFrame) -> DataFrame:
        smaller = entries.filter(smaller_filter).toDF(
            "key", "small", "small_size", "small_most"
        )
        return (
            salted_join(entries, smaller, "key", find_hot_keys(entries, "key"))
            .filter("small_size < size OR (small_size = size AND small < src)")
            .filter(
                f"least(most, small_most) >= {overlap_ratio!r}D * (size + small_size)"
            )
            .selectExpr("small", "src", "size + small_size AS sizes")
        )

    # `most` is an upper bound on the overlap, given that the key is a prefix of the intersection.
    entries = members.selectExpr("dst AS key", "src", "size", "rest AS most").filter(
        larger_filter
    )
    min_overlap = f"ceil({threshold!r}D * size)"
    candidate_dfs = []
    for prefix_length in range(1, max_prefix_length):
        costs = entries.groupBy("key").agg(
            expr(f"count(*) / 2 * count_if({smaller_filter}) AS pairs"),
            expr(f"sum(most - {min_overlap} + 1) AS added"),
        )
        frequent_keys, num_keys, _ = save_with_metrics(
            costs.filter(f"pairs > {PREFIX_EXTENSION_RATIO} * added").select("key")
        )
        if num_keys == 0:
            break
        candidate_dfs.append(
            generate_candidates(
                broadcast_or_salted_join(
                    entries, frequent_keys, "key", "left_anti", num_keys
                )
            )
        )
        extensions = broadcast_or_salted_join(
            entries, frequent_keys, "key", "left_semi", num_keys
        ).selectExpr("key", "src", f"explode(sequence({min_overlap}, most)) AS most")
        extended = extensions.withColumn("rest", col("most") - prefix_length).join(
            members, ["src", "rest"]
        )
        entries = materialize(
            extended.selectExpr("xxhash64(key, dst) AS key", "src", "size", "most")
        )
    return reduce(
        DataFrame.union, candidate_dfs, generate_candidates(entries)
    ).distinct()


def find_similar_neighbourhoods(
    edges: DataFrame, min_jaccard: float, min_size: int
) -> DataFrame:
    """Return hero1 < hero2 and `jaccard` for all neighbourhood pairs that reach `min_jaccard`.

    A neighbourhood is the set of `dst` values of one `src`. Those smaller than `min_size` are
    ignored. With members ordered by ascending frequency, two similar neighbourhoods must share a
    member of their prefixes. Only prefixes generate candidates, so high-degree hubs generate very
    few and no pair is missed. Candidates are then verified exactly. See Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection" (WWW 2008).
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must lie above 0 and be at most 1")
    members = checkpoint(_order_members_by_frequency(checkpoint(edges), min_size))
    neighbourhoods = members.select("src", "dst")
    candidates = _candidate_pairs(members, min_jaccard, min_size)
    return (
        broadcast_or_salted_join(
            neighbourhoods.toDF("small", "dst"), candidates, "small"
        )
        .join(neighbourhoods.hint("merge"), ["src", "dst"], "left_semi")
        .groupBy("small", "src", "sizes")
        .agg(expr("count(*) / (sizes - count(*)) AS jaccard"))
        .filter(col("jaccard") >= min_jaccard)
        .selectExpr(
            "least(small, src) AS hero1", "greatest(small, src) AS hero2", "jaccard"
        )
    )
