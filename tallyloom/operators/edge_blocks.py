"""NumPy kernels for connected components, run on each partition of the edges."""

import numpy as np
import pyarrow as pa

# Number of edges that a task buffers before processing them as a block.
BLOCK_EDGES = 1_000_000


def _blocks(batches):
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += batch.num_rows
        if num_rows >= BLOCK_EDGES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _component_min_ids(first: np.ndarray, second: np.ndarray, size: int) -> np.ndarray:
    """Return the minimum vertex id in the connected component of each of `size` vertices."""
    roots = np.arange(size)
    while len(first):
        np.minimum.at(roots, np.maximum(first, second), np.minimum(first, second))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        unmerged = roots[first] != roots[second]
        first = roots[first[unmerged]]
        second = roots[second[unmerged]]
    return roots


def offer_leaders(batches):
    """Yield each vertex's leader candidate: the lowest-ranked vertex reachable within the block.

    Input columns are src, dst, src_rank and dst_rank. Output columns are id and offer.
    """
    for edges in _blocks(batches):
        ids, ranks = (
            np.concatenate(
                [edges[f"src{suffix}"].to_numpy(), edges[f"dst{suffix}"].to_numpy()]
            )
            for suffix in ("", "_rank")
        )
        _, first_indices, dense_ranks = np.unique(
            ranks, return_index=True, return_inverse=True
        )
        ids_by_rank = ids[first_indices]
        roots = _component_min_ids(*np.split(dense_ranks, 2), len(ids_by_rank))
        yield pa.record_batch({"id": ids_by_rank, "offer": ids_by_rank[roots]})
