"""Estimate a graph's distance distribution by searching from a stratified sample of vertices."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, when, xxhash64

from tallyloom.operators.ranking import count_by_key, top_k_per_group
from tallyloom.operators.skew import PrepartitionedTable, broadcast_or_salted_join
from tallyloom.operators.traversal import MASK_BITS, search_many
from tallyloom.sources.scratch import checkpoint, save_with_metrics

# Number of hops used to estimate a vertex's reach.
LOOKAHEAD_STEPS = 3


def _estimate_reach(edges: DataFrame) -> DataFrame:
    """Estimate each src's share of reachable pairs as `weight`, across short and long distances.

    At short distances, a vertex's reach is approximated by its number of walks of that length. At
    long distances, all vertices are weighted equally. The weights sum to 1.
    """
    walks, num_vertices, metrics = save_with_metrics(
        count_by_key(edges, "src"), total=expr("sum(double(n))")
    )
    if num_vertices == 0:
        return walks.selectExpr("src", "0D AS weight")
    share_dfs = [
        walks.selectExpr(
            "src", f"1 / {num_vertices} + n / {metrics['total']!r}D AS share"
        )
    ]
    for _ in range(1, LOOKAHEAD_STEPS):
        neighbour_walks = broadcast_or_salted_join(
            edges, walks.toDF("dst", "n"), "dst", "left", num_vertices
        )
        walk_count = expr(
            f"least(sum(1D + coalesce(n, 0)), count(*) + {num_vertices}) AS n"
        )
        walks, _, metrics = save_with_metrics(
            neighbour_walks.groupBy("src").agg(walk_count), total=F.sum("n")
        )
        share_dfs.append(walks.selectExpr("src", f"n / {metrics['total']!r}D"))
    weight = expr(f"sum(share) / {LOOKAHEAD_STEPS + 1} AS weight")
    return reduce(DataFrame.union, share_dfs).groupBy("src").agg(weight)


def _stratify(weights: DataFrame, num_strata: int) -> DataFrame:
    """Group vertices of similar weight into strata with roughly equal total weight.

    The highest-weight vertices are outliers, so they form an extra stratum that is sampled in full.
    """
    # Log-scale buckets a few percent wide limit the global window to a few hundred rows.
    bucketed = checkpoint(weights.withColumn("grade", expr("floor(16 * log2(weight))")))
    outliers = bucketed.orderBy(desc("weight"), "src").take(MASK_BITS)
    is_outlier = col("src").isin([row.src for row in outliers])
    totals = (
        bucketed.filter(~is_outlier).groupBy("grade").agg(expr("sum(weight) AS total"))
    )
    midpoint_quantile = (
        "(sum(total) OVER (ORDER BY grade) - total / 2) / sum(total) OVER ()"
    )
    bucket_strata = totals.selectExpr(
        "grade",
        f"least(int({num_strata} * {midpoint_quantile}), {num_strata - 1}) AS stratum",
    )
    stratum = when(is_outlier, num_strata).otherwise(col("stratum"))
    vertices = broadcast_or_salted_join(bucketed, bucket_strata, "grade", "left")
    return vertices.select(expr("src AS hero_id"), stratum.alias("stratum"))


def pairs_within_distance(
    edges: DataFrame, max_steps: int, num_strata: int, seed: int
) -> DataFrame:
    """Estimate the number of ordered pairs (`pairs_estimate`) within each `distance`, from 1.

    Exact searches over the full graph start from 64 pseudo-random vertices per stratum, each
    weighted by the inverse of the stratum's sampling rate. The estimate is unbiased. Stratifying by
    estimated reach removes most of the variance caused by hubs, and a message needs only one bitmask
    per stratum, whereas a cardinality sketch of the same accuracy would take a kilobyte. Pairs at
    distance 1 are counted exactly.
    """
    if max_steps < 1 or num_strata < 1:
        raise ValueError("max_steps and strata must be at least 1")
    mask_cols = [f"mask_{stratum}" for stratum in range(num_strata + 1)]
    with PrepartitionedTable(edges, "src") as edge_table:
        vertices = _stratify(_estimate_reach(edge_table.rows), num_strata)
        sizes = dict(count_by_key(vertices, "stratum").collect())
        sources = top_k_per_group(
            vertices, "stratum", [xxhash64(lit(seed), "hero_id")], MASK_BITS
        )
        mask_exprs = [
            f"if(stratum = {i}, shiftleft(1L, place - 1), 0) {m}"
            for i, m in enumerate(mask_cols)
        ]
        levels = list(
            search_many(
                edge_table,
                sources.selectExpr("hero_id", *mask_exprs),
                mask_cols,
                max_steps,
            )
        )

    sample_weights = [
        max(sizes.get(stratum, 0) / MASK_BITS, 1.0) for stratum in range(len(mask_cols))
    ]
    pairs_expr = " + ".join(
        f"{w!r}D * bit_count({mask})" for w, mask in zip(sample_weights, mask_cols)
    )
    all_distances = edges.sparkSession.range(1, max_steps + 1, numPartitions=1)
    return (
        reduce(DataFrame.union, levels)
        .filter("distance > 1")
        .selectExpr("distance", f"{pairs_expr} AS pairs")
        .union(edge_table.rows.filter("src != dst").selectExpr("1", "1D"))
        .union(all_distances.selectExpr("int(id)", "0D"))
        .groupBy("distance")
        .agg(expr("sum(pairs) AS pairs"))
        .selectExpr("distance", "sum(pairs) OVER (ORDER BY distance) AS pairs_estimate")
    )
