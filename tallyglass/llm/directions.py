"""Double-precision vector normalisation that is safe for entries of any magnitude."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyglass.llm import tasks


def unit_vectors_by_length(
    vectors: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and unit vectors."""
    sizes = tasks.list_sizes(vectors)
    for size in np.unique(sizes):
        row_indices = np.flatnonzero(sizes == size)
        yield row_indices, to_unit_length(tasks.as_matrix(vectors.take(row_indices)))


def to_unit_length(vectors: np.ndarray) -> np.ndarray:
    """Divide each row by its L2 norm. Rows must be non-zero."""
    vectors = rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row exactly by a power of two so squares cannot overflow."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1], out=vectors
    )
