"""Connected components with an initial per-task union-find, which avoids most iterations."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyglass.llm import tasks
from tallyglass.operators import components

LINKS_AT_ONCE = 2**20


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where root is the smallest id in its component.

    ``edges`` has two columns of integer ids. Each task contracts its edges into star graphs, which
    the generic operator then merges, so no component has to be collected in a single task.
    """

    def contract_to_stars(distinct_edges: DataFrame) -> DataFrame:
        return tasks.map_batches(distinct_edges, _local_stars, "node long, root long")

    return components.connected_components(edges, contract_to_stars)


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union ``left`` with ``right`` pairwise and return the smallest index in each index's set.

    ``roots`` is the union-find result for earlier edges, or ``arange(n)`` initially. It is modified
    in place and must not be reused.
    """
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def _local_stars(batches: tasks.Batches) -> tasks.Batches:
    for edges in tasks.coalesce_batches(batches, LINKS_AT_ONCE):
        nodes, indices = np.unique(
            [col.to_numpy() for col in edges.columns], return_inverse=True
        )
        roots = nodes[merge_roots(np.arange(len(nodes)), *indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
