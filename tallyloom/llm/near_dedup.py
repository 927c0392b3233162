"""Near-duplicate clustering using ProbMinHash, LSH banding and exact verification.

Two documents share an *edge* if the probability Jaccard similarity of their count-weighted word
shingles meets the threshold. A *cluster* (`class_id` in the output) is a connected component.

Documents with identical shingle profiles collapse into one *node*. Nodes whose signatures match in
a band share a *bucket*. Buckets are resolved without generating all pairs or losing connectivity:

1. Verify every member against the bucket's *pivot*. This resolves buckets of two nodes, and buckets
   of any size whose members are all highly similar.
2. In buckets too large for one task, prune members that provably cannot match a node in another
   cluster. These are mostly documents that share only a passage.
3. Search buckets that still span multiple clusters in blocks of bounded size, emitting only edges
   that merge clusters. The bucket's largest cluster is not compared with itself.
"""

import math
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    substring,
    xxhash64,
)

from tallyloom.llm.corpus import (
    ROW_KEY_TYPE,
    select_unique_by_keys,
    row_key,
    to_utf8_bytes,
)
from tallyloom.llm.kernels import probminhash
from tallyloom.operators.components import connected_components
from tallyloom.operators.graph import undirected_edges
from tallyloom.operators.ranking import sum_by_key, top_k_per_group
from tallyloom.operators.skew import find_hot_keys, salted_join, skew_aware_join
from tallyloom.session import get_shuffle_partitions
from tallyloom.sources.lines import split_valid_invalid
from tallyloom.sources.scratch import (
    SaveResult,
    materialize,
    materialized,
    save_with_metrics,
)

# A block holds at most two tiles. A node's weight is its text size plus NODE_BYTES; this fixed
# overhead bounds the number of nodes per tile.
TILE_BYTES = 2**22
NODE_BYTES = 2**11
# Skip verification if a pair's estimate is more than this many standard errors below the threshold.
ESTIMATE_ERRORS = 5


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold, shingle size and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no bucket with probability (1 - s ** band_size) ** bands. By
    default this false negative rate is 6 in 100,000 at the threshold and 3 in 10 million at 0.85.
    """

    threshold: float = 0.8
    words: int = 5
    bands: int = 32
    band_size: int = 6

    @property
    def registers(self) -> int:
        """The number of registers in a signature."""
        return self.bands * self.band_size

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a pair to qualify for exact verification."""
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.registers)
        return self.threshold - ESTIMATE_ERRORS * std_error


def _join_endpoint_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join a (node, value) table to both `src` and `dst`, adding `of_src` and `of_dst`."""
    pairs, num_pairs, _ = save_with_metrics(pairs, materialize)
    joined = pairs
    for endpoint in ("src", "dst"):
        joined = salted_join(
            joined,
            values.toDF(endpoint, f"of_{endpoint}"),
            endpoint,
            find_hot_keys(pairs, endpoint, num_pairs),
        )
    return joined


def _verified(
    pairs: DataFrame, candidates: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return pairs that meet the threshold, prefiltering on signatures before joining the texts."""

    @arrow_udf("double")
    def estimate_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return probminhash.estimate_similarities(left, right, registers)

    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return probminhash.compute_exact_similarities(left, right, words)

    registers, words = rule.registers, rule.words
    signature_pairs = _join_endpoint_values(
        pairs, candidates.select("node", "signature")
    )
    likely_pairs = signature_pairs.filter(
        estimate_similarity("of_src", "of_dst") >= rule.least_estimate
    ).select("src", "dst")
    text_pairs = _join_endpoint_values(likely_pairs, candidates.select("node", "data"))
    return text_pairs.filter(
        compute_similarity("of_src", "of_dst") >= rule.threshold
    ).select("src", "dst")


def _bucket_members(nodes: SaveResult, rule: SimilarityConfig) -> DataFrame:
    """Return (bucket, node, pivot, size) rows for LSH buckets with more than one node."""
    band_hashes = (
        xxhash64(
            lit(band), substring("signature", band * rule.band_size + 1, rule.band_size)
        )
        for band in range(rule.bands)
    )
    node_buckets = nodes.rows.select(
        "node", explode(array(*band_hashes)).alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        expr("min(node) AS pivot"), expr("count(*) AS size")
    )
    shared_buckets = buckets.filter("size > 1")
    return materialize(
        skew_aware_join(
            node_buckets, shared_buckets, ["bucket"], size=nodes.size * rule.bands
        )
    )


def _unresolved_buckets(members: DataFrame) -> SaveResult:
    """Return the members of buckets that span multiple clusters.

    Each row includes the bucket's total weight (`load`) and its largest cluster by weight (`main`).
    """
    members, num_members, _ = save_with_metrics(
        members.select("bucket", "node", "label", "weight"), materialize
    )
    buckets = (
        sum_by_key(members.drop("node"), "bucket", "label")
        .groupBy("bucket")
        .agg(expr("sum(weight) AS load"), expr("max(struct(weight, label)) AS main"))
        .filter("main.weight < load")
    )
    members = skew_aware_join(members, buckets, ["bucket"], size=num_members)
    return save_with_metrics(
        members, materialize, heaviest=expr("coalesce(max(load), 0)")
    )


@materialized
def _filter_candidate_nodes(nodes: DataFrame, rule: SimilarityConfig) -> DataFrame:
    """Given (node, label, data) rows, return the nodes that could match one in another cluster.

    Pruning uses an upper bound on similarity. Let u be the fraction of a node's weight on shingles
    found in no other cluster. A shared shingle with mass p in this node, and at most m in any node,
    contributes at most min(p, 1 / (u/p + 1/m)).
    """
    shingles = nodes.mapInArrow(
        partial(probminhash.list_shingles, words=rule.words),
        "node bigint, label bigint, shingle bigint, mass double",
    )
    shingles, num_shingles, _ = save_with_metrics(shingles, materialize)
    shingle_stats = shingles.groupBy("shingle").agg(
        expr("min(label) != max(label) AS mixed"), expr("max(mass) AS most")
    )
    bound_term_sql = "1 / (greatest(1 - share, 0) / s.mass + 1 / s.most)"
    return (
        skew_aware_join(
            shingles, shingle_stats.filter("mixed"), ["shingle"], size=num_shingles
        )
        .groupBy("node")
        .agg(
            expr("sum(mass) AS share"),
            expr("collect_list(struct(mass, most)) AS terms"),
        )
        .withColumn(
            "ceiling",
            expr(f"aggregate(terms, 0D, (total, s) -> total + {bound_term_sql})"),
        )
        .filter(least("share", "ceiling") >= rule.threshold - 1e-9)
        .select("node")
    )


def _blocks(members: DataFrame) -> DataFrame:
    """Return (block, node, label) rows so every cross-cluster pair in a bucket shares a block."""
    main_weight_sql = f"if(load > {TILE_BYTES}, main.weight, 0)"
    tiled = members.selectExpr(
        "*",
        f"ceil((load - {main_weight_sql}) / {TILE_BYTES}) AS tiles",
        f"ceil({main_weight_sql} / {TILE_BYTES}) AS main_tiles",
        "main_tiles > 0 AND label = main.label AS in_main",
        "if(in_main, tiles, 0) + pmod(xxhash64(node), if(in_main, main_tiles, tiles)) AS tile",
    )
    other_tile = expr("explode(sequence(0, tiles + if(in_main, 0, main_tiles) - 1))")
    block_sql = "xxhash64(bucket, least(tile, other), greatest(tile, other)) AS block"
    return tiled.withColumn("other", other_tile).selectExpr(block_sql, "node", "label")


def _find_remaining_edges(
    members: SaveResult, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return the (src, dst) edges needed to merge all matching clusters in unresolved buckets."""
    if members.metrics["heaviest"] > TILE_BYTES:
        large_buckets, small_buckets = split_valid_invalid(
            members.rows, col("load") > TILE_BYTES
        )
        candidates = _filter_candidate_nodes(
            texts.join(large_buckets.select("node", "label").distinct(), "node"), rule
        )
        members = _unresolved_buckets(
            small_buckets.unionByName(
                large_buckets.join(candidates, "node", "left_semi")
            )
        )
    link_blocks = partial(
        probminhash.link_blocks, words=rule.words, threshold=rule.threshold
    )
    return (
        _blocks(members.rows)
        .join(texts, "node")
        .repartition(get_shuffle_partitions(texts.sparkSession), "block")
        .sortWithinPartitions("block")
        .mapInArrow(link_blocks, "src bigint, dst bigint")
    )


def _label_components(edges: DataFrame) -> DataFrame:
    return materialize(
        connected_components(edges).selectExpr("id AS node", "lowest AS label")
    )


def _cluster_nodes(
    nodes: SaveResult, texts: DataFrame, rule: SimilarityConfig
) -> DataFrame:
    """Return `node` and its cluster `label` for every node with at least one edge."""
    members = _bucket_members(nodes, rule)
    candidates = nodes.rows.join(members, "node", "left_semi").join(texts, "key")
    candidates = materialize(top_k_per_group(candidates, "key", ["node"], 1))
    pivot_pairs = undirected_edges(members.selectExpr("node AS src", "pivot AS dst"))
    edges = materialize(_verified(pivot_pairs, candidates, rule))
    clusters = _label_components(edges)

    weighted_nodes = candidates.join(clusters, "node", "left").selectExpr(
        "node", "coalesce(label, node) AS label", f"bytes + {NODE_BYTES} AS weight"
    )
    unresolved = _unresolved_buckets(
        members.filter("size > 2 AND node != pivot").join(weighted_nodes, "node")
    )
    if not unresolved.size:
        return clusters
    extra_edges = save_with_metrics(
        _find_remaining_edges(unresolved, candidates["node", "data"], rule), materialize
    )
    return (
        _label_components(edges.unionByName(extra_edges.rows))
        if extra_edges.size
        else clusters
    )


@materialized
def near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates, returning (key, doc_id, class_id, class_size, kept) per document.

    `class_id` is the cluster's lowest doc_id, nulls last. Exactly one row per cluster is marked
    `kept`, even if the input has duplicate rows. Words are whitespace-delimited and case-sensitive.
    A text shorter than one shingle only matches texts with the same words. Null and blank texts
    form a single cluster.
    """
    texts = docs.select(row_key().alias("key"), to_utf8_bytes().alias("data"))
    sketches = texts.mapInArrow(
        partial(probminhash.sketch, words=rule.words, registers=rule.registers),
        f"key {ROW_KEY_TYPE}, bytes bigint, digest binary, signature binary",
    )
    sketches = sketches.withColumn("serial", monotonically_increasing_id())
    sketches, num_docs, _ = save_with_metrics(sketches, materialize)

    nodes = sketches.groupBy("digest", "signature").agg(
        expr("min(struct(isnull(key.doc_id) AS unnamed, key, serial, bytes)) AS first"),
        expr("count(*) AS copies"),
    )
    nodes = save_with_metrics(
        nodes.selectExpr("*", "first.key", "first.serial AS node"), materialize
    )
    node_signatures = nodes._replace(
        rows=nodes.rows.select("node", "key", "first.bytes", "signature")
    )
    labelled = nodes.rows.join(
        _cluster_nodes(node_signatures, texts, rule), "node", "left"
    )
    labelled = materialize(
        labelled.selectExpr(
            "digest", "first", "copies", "coalesce(label, node) AS label"
        )
    )

    clusters = labelled.groupBy("label").agg(
        expr("min(first) AS head"), expr("sum(copies) AS class_size")
    )
    clusters_by_digest = skew_aware_join(
        labelled.select("digest", "label"), clusters, ["label"], size=nodes.size
    )
    return skew_aware_join(
        sketches.drop("signature"), clusters_by_digest, ["digest"], size=num_docs
    ).selectExpr(
        "key",
        "key.doc_id",
        "head.key.doc_id AS class_id",
        "class_size",
        "serial = head.serial AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the lowest doc_id from each `near_duplicates` cluster, unchanged."""
    return select_unique_by_keys(docs, near_duplicates(docs, rule).filter("kept"))
