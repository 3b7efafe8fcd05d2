"""Count repeated prefixes using multikey quicksort (Bentley and Sedgewick, 1997).

Suffix pointers are partitioned three ways on the key at their current depth. The less-than and
greater-than partitions stay at that depth. The equal partition shares one more key, so its size
gives a prefix count, and it advances to the next key. Partitions with too little total weight to
hold a frequent prefix are pruned. Each step is vectorised across all active partitions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from tallyglass.llm.tasks import offsets


class Prefixes(NamedTuple):
    """Parallel arrays of prefixes: a pointer to one occurrence, the length in keys and the count."""

    pointers: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def frequent_prefixes(
    keys: np.ndarray,
    pointers: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    min_count: int,
) -> Prefixes:
    """Return all prefixes of up to ``max_depth`` keys with a weighted count >= ``min_count``.

    Suffix ``i`` starts at ``keys[pointers[i]]``, must have at least ``max_depth`` keys and
    represents ``weights[i]`` occurrences.
    """
    empty_result = (np.zeros(0, np.int64),) * 3
    prefix_batches = _partition(keys, pointers, weights, max_depth, min_count)
    return Prefixes(*map(np.concatenate, zip(empty_result, *prefix_batches)))


def _partition(
    keys: np.ndarray,
    pointers: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    min_count: int,
) -> Iterator[Prefixes]:
    """Yield the frequent prefixes found at each partitioning step.

    Active partitions are stored contiguously in ``cursors``, which point to the next keys to compare.
    """
    rng = np.random.default_rng(0)
    cursors = pointers
    sizes = np.array([len(pointers)])
    depths = np.array([0])
    while len(cursors):
        starts = offsets(sizes)[:-1]
        current_keys = keys[cursors]
        pivot_candidates = current_keys[
            starts + rng.integers(sizes, size=(3, len(sizes)))
        ]
        pivots = np.repeat(np.sort(pivot_candidates, axis=0)[1], sizes)
        next_partitions = []
        for compare, step in ((np.less, 0), (np.equal, 1), (np.greater, 0)):
            indices = np.flatnonzero(compare(current_keys, pivots))
            bounds = np.searchsorted(indices, offsets(sizes))
            partition_sizes = np.diff(bounds)
            counts = np.diff(offsets(weights[indices])[bounds])
            is_frequent = counts >= min_count
            if step:
                prefix_arrays = (
                    cursors[indices[bounds[:-1]]] - depths,
                    depths + 1,
                    counts,
                )
                yield Prefixes(*(values[is_frequent] for values in prefix_arrays))
            is_active = is_frequent & (depths + step < max_depth)
            indices = indices[np.repeat(is_active, partition_sizes)]
            sizes_and_depths = partition_sizes[is_active], depths[is_active] + step
            next_partitions.append(
                (cursors[indices] + step, weights[indices], *sizes_and_depths)
            )
        cursors, weights, sizes, depths = map(np.concatenate, zip(*next_partitions))
