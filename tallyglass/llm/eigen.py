"""Eigendecomposition of a scatter matrix by pivoted Cholesky and one-sided Jacobi rotations.

The matrix is factored as ``L @ L.T``, and the columns of ``L`` are rotated until they are
orthogonal. Their squared norms are then the eigenvalues, and their directions the eigenvectors
(Veselic and Hari, 1989). Unlike tridiagonal reduction, this preserves the relative accuracy of
small eigenvalues when dimensions differ widely in scale, which matters because whitening divides
by them.
"""

from collections.abc import Iterator

import numpy as np

MAX_SWEEPS = 60

_EPSILON = np.finfo(float).eps


def eigenpairs(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive eigenvalues in descending order, and their unit eigenvectors as rows.

    The largest-magnitude entry of each eigenvector is positive.
    """
    factor, perm = pivoted_cholesky(scatter)
    columns = orthogonalise(factor.T)[:, np.argsort(perm)]
    norms = np.linalg.norm(columns, axis=1)
    signs = np.where(
        columns.max(axis=1, initial=0) < -columns.min(axis=1, initial=0), -1, 1
    )
    descending = np.argsort(-norms, kind="stable")
    return norms[descending] ** 2, (columns / (signs * norms)[:, None])[descending]


def pivoted_cholesky(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a lower triangular ``L`` and ``perm`` such that ``L @ L.T == scatter[perm][:, perm]``.

    Each step pivots on the dimension with the largest residual variance. Dimensions whose residual
    is only rounding error relative to their own variance are skipped, so the number of columns in
    ``L`` equals the rank of the matrix.
    """
    size = len(scatter)
    factor = np.zeros((size, size))
    perm = np.arange(size)
    residual = scatter.diagonal().copy()
    tolerance = 16 * size * _EPSILON * scatter.diagonal()
    for rank in range(size):
        residual[residual <= tolerance[perm]] = 0
        pivot = rank + residual[rank:].argmax()
        if not residual[pivot]:
            return factor[:, :rank], perm
        for values in (factor, perm, residual):
            values[[rank, pivot]] = values[[pivot, rank]]
        column = (
            scatter[perm[rank:], perm[rank]]
            - factor[rank:, :rank] @ factor[rank, :rank]
        )
        factor[rank:, rank] = np.where(
            residual[rank:] > 0, column / np.sqrt(residual[rank]), 0
        )
        residual -= factor[:, rank] ** 2
    return factor, perm


def orthogonalise(vectors: np.ndarray) -> np.ndarray:
    """Apply Jacobi rotations to pairs of row vectors until all are orthogonal."""
    vectors = vectors.copy()
    tolerance = 2 * np.sqrt(vectors.shape[1]) * _EPSILON
    for _ in range(MAX_SWEEPS):
        rotated = [
            _rotate(vectors, *pairs, tolerance)
            for pairs in _round_robin_pairs(len(vectors))
        ]
        if not any(rotated):
            return vectors
    raise ArithmeticError(f"The rotations did not settle in {MAX_SWEEPS} sweeps")


def _round_robin_pairs(n_vectors: int) -> Iterator[np.ndarray]:
    """Yield all index pairs in rounds of disjoint pairs, so each round can be rotated at once."""
    indices = np.arange(n_vectors + n_vectors % 2)
    for _ in range(len(indices) - 1):
        pairs = np.stack([indices, indices[::-1]])[:, : len(indices) // 2]
        yield pairs[:, pairs.max(axis=0) < n_vectors]
        indices[1:] = np.roll(indices[1:], 1)


def _rotate(
    vectors: np.ndarray, first: np.ndarray, second: np.ndarray, tolerance: float
) -> bool:
    """Orthogonalise each pair in place by the smallest angle. Return whether any was rotated."""
    a, b = vectors[first], vectors[second]
    aa = np.vecdot(a, a)
    bb = np.vecdot(b, b)
    ab = np.vecdot(a, b)
    to_rotate = np.abs(ab) > tolerance * np.sqrt(aa) * np.sqrt(bb)
    cotangent = (bb - aa) / np.where(to_rotate, 2 * ab, 1)
    tangent = (
        to_rotate
        * np.copysign(1, cotangent)
        / (np.abs(cotangent) + np.hypot(1, cotangent))
    )
    cosine = 1 / np.hypot(1, tangent)[:, None]
    sine = cosine * tangent[:, None]
    vectors[first], vectors[second] = cosine * a - sine * b, sine * a + cosine * b
    return bool(to_rotate.any())
