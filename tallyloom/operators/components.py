"""Connected components and community detection for undirected graphs."""

from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators import edge_blocks
from tallyloom.operators.graph import with_reverse_edges, undirected_edges
from tallyloom.operators.skew import (
    PrepartitionedTable,
    broadcast_or_salted_join,
    broadcast_or_salted_joins,
)
from tallyloom.sources.scratch import (
    SaveResult,
    checkpoint,
    materialize,
    save_with_metrics,
)

# Pickle the block functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(edge_blocks)


def _choose_leaders(edges: DataFrame, seed: int) -> SaveResult:
    """Choose each vertex's `leader`: the candidate with the lowest pseudo-random rank."""
    rank_expr = f"xxhash64({seed}, {{}})".format
    ranked = edges.selectExpr(
        "src", "dst", f"{rank_expr('src')} src_rank", f"{rank_expr('dst')} dst_rank"
    )
    candidates = ranked.mapInArrow(edge_blocks.offer_leaders, "id bigint, offer bigint")
    return save_with_metrics(
        candidates.groupBy("id").agg(
            expr(f"min_by(offer, {rank_expr('offer')}) AS leader")
        )
    )


def _contract_edges(edges: DataFrame, leaders: SaveResult) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate undirected edges."""
    lookups = {
        endpoint: leaders.rows.toDF(endpoint, f"new_{endpoint}")
        for endpoint in ("src", "dst")
    }
    relabelled = broadcast_or_salted_joins(edges, lookups, size=leaders.size)
    return undirected_edges(relabelled.selectExpr("new_src AS src", "new_dst AS dst"))


def _label_groups(members: DataFrame) -> DataFrame:
    """Group (id, leader) rows by leader and return each id with its group's `lowest` id and `size`."""
    groups = members.groupBy("leader").agg(
        expr("min(id) AS lowest"), expr("count(*) AS size")
    )
    return broadcast_or_salted_join(members, groups, "leader").select(
        "id", "lowest", "size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each vertex id in the (src, dst) edges with its component's `lowest` id and `size`.

    Each iteration contracts every vertex into a leader chosen from its neighbours and any other
    vertices reachable within one edge block. This shrinks the graph by a constant factor regardless
    of topology, so even a long chain takes only O(log n) iterations. See Bögeholz et al.,
    "In-database connected component analysis" (ICDE 2020).
    """
    levels = []
    for seed in count():
        levels.append(_choose_leaders(edges, seed))
        # Materializing resets the plan's size estimate, which these joins would otherwise cube.
        edges, num_edges, _ = save_with_metrics(
            _contract_edges(edges, levels[-1]), materialize
        )
        if num_edges == 0:
            break

    members = levels.pop().rows
    for level in reversed(levels):
        joined = broadcast_or_salted_join(
            level.rows, members.toDF("leader", "root"), "leader", "left"
        )
        members = joined.selectExpr("id", "coalesce(root, leader) AS leader")
    return _label_groups(checkpoint(members) if levels else members)


def label_propagation(edges: DataFrame, num_iterations: int) -> DataFrame:
    """Return each vertex id with its community's `lowest` id and `size`, ignoring self-loops.

    In each iteration a vertex adopts the most frequent label among itself and its neighbours. Ties
    are broken by a hash of the label, so the result is deterministic. Labels propagate only along
    edges, which are treated as undirected and deduplicated.
    """
    with PrepartitionedTable(
        with_reverse_edges(undirected_edges(edges)), "src"
    ) as partitioned_edges:
        labels, num_vertices, _ = save_with_metrics(
            partitioned_edges.rows.selectExpr("src", "src AS label").distinct()
        )
        for _ in range(num_iterations):
            messages = (
                partitioned_edges.join(labels, num_vertices)
                .select("dst", "label")
                .union(labels)
            )
            top_label = expr(
                "max(struct(count, xxhash64(label) AS draw, label)).label AS label"
            )
            label_counts = messages.groupBy("dst", "label").count()
            labels = checkpoint(label_counts.groupBy(expr("dst AS src")).agg(top_label))
    return _label_groups(labels.toDF("id", "leader"))
