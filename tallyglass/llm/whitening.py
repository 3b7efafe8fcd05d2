"""PCA whitening of embeddings: uncorrelated unit-variance components, ordered by explained variance.

Embeddings tend to be anisotropic, so a few directions dominate cosine similarity. Whitening weights
all directions equally, and the leading components give a compact representation of a vector.

Fitting makes two passes over the distinct vectors: one for exact sums and one for the scatter
matrix. Vectors are centred before multiplying to avoid losing precision when the mean is large.
Each task accumulates one matrix, Spark sums these element-wise, and only the final d x d matrix is
collected to the driver.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm import tasks
from tallyglass.llm.eigen import eigenpairs
from tallyglass.sources.tables import stage


def deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Deduplicate ``codes`` so that duplicates cannot bias a fit, and stage the result for reuse.

    Shorter vectors are treated as zero-padded. Duplicates are combined map-side before the shuffle.
    """
    pos_from_end = F.array_position(
        F.transform(F.reverse("codes"), lambda code: code != 0), True
    )
    length = (
        F.when(pos_from_end > 0, F.size("codes") + 1 - pos_from_end)
        .otherwise(0)
        .cast("int")
    )
    unpadded = F.when(
        F.try_element_at("codes", F.lit(-1)) == 0, F.slice("codes", 1, length)
    )
    return stage(
        vectors.select(unpadded.otherwise(F.col("codes")).alias("codes")).distinct()
    )


@dataclass(frozen=True)
class Centre:
    """The mean of ``count`` integer vectors, stored exactly as per-dimension ``sums``."""

    count: int
    sums: tuple[int, ...]

    @classmethod
    def of(cls, vectors: DataFrame) -> "Centre":
        """Compute the row count and per-dimension sums of the ``codes`` column."""
        partial_sums = tasks.map_batches(
            vectors.select("codes"), _sum_codes, "at long, sum decimal(38,0)"
        )
        sums = partial_sums.groupBy("at").sum("sum").collect()
        return cls(vectors.count(), tuple(int(total) for _, total in sorted(sums)))

    def subtract(self, codes: pa.ListArray) -> np.ndarray:
        """Centre the vectors, subtracting the mean's floating-point rounding error separately."""
        means = [Fraction(total, self.count) for total in self.sums]
        rounding_errors = [float(mean - Fraction(float(mean))) for mean in means]
        return (
            tasks.as_matrix(codes, len(means))
            - np.array(means, float)
            - rounding_errors
        )

    def with_deviations(self, vectors: DataFrame) -> DataFrame:
        """Add ``deviation``: each vector's squared distance from the mean, times ``count`` squared.

        The value is an arbitrary-precision integer, so it is stored exactly as a decimal string.
        """
        return tasks.with_computed_column(
            vectors, "deviation", self._deviations, F.col("codes"), "string"
        )

    def _deviations(self, vectors: pa.ListArray) -> pa.StringArray:
        """Compute exact deviations, centring on the floored mean so sums usually fit in int64."""
        n, sums = self.count, np.array(self.sums, object)
        codes = tasks.as_matrix(vectors, len(sums))
        floor_mean = sums // n
        bound = (
            int(codes.max(initial=0))
            - int(codes.min(initial=0))
            + abs(floor_mean).max(initial=0)
        )
        dtype = np.int64 if len(sums) * bound * max(bound, n) < 2**63 else object
        deltas = codes.astype(dtype) - floor_mean.astype(dtype)
        remainders = sums % n
        squares = (deltas * deltas).sum(axis=1)
        cross = deltas @ remainders.astype(dtype)
        exact = (
            n * n * squares.astype(object)
            - 2 * n * cross.astype(object)
            + sum(remainders * remainders)
        )
        return pa.array(map(str, exact), pa.string())


@dataclass(frozen=True)
class Whitening:
    """A fitted model: the mean and unit ``components`` (rows), by descending ``variances``."""

    centre: Centre
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, vectors: DataFrame, max_components: int | None = None) -> "Whitening":
        """Fit on all ``codes`` in ``vectors``, usually the output of :func:`deduplicate_vectors`.

        Uses population variance (divisor n). Zero-variance directions cannot be whitened and are
        dropped, so an empty table or a single vector yields no components. When variances are tied,
        any orthogonal directions may be chosen.
        """
        centre = Centre.of(vectors)
        scatter = _compute_scatter_matrix(vectors, centre.subtract, len(centre.sums))
        eigenvalues, components = (
            array[:max_components] for array in eigenpairs(scatter)
        )
        count = max(centre.count, 1)
        return cls(
            centre, eigenvalues / count, components, float(scatter.trace() / count)
        )

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return (self.variances / self.total_variance).tolist()

    def transform(self, vectors: DataFrame) -> DataFrame:
        """Add or replace ``whitened``: each row's whitened ``codes``, one value per component.

        Rows are not shuffled or deduplicated, and other columns are preserved.
        """
        codes = F.col("codes")
        return tasks.with_computed_column(
            vectors, "whitened", self._lists, codes, "array<double>"
        )

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the whitened covariance and the identity.

        This measures rounding error on the training vectors and drift on new ones.
        """
        width = len(self.variances)
        covariance = _compute_scatter_matrix(vectors, self._whiten, width) / max(
            vectors.count(), 1
        )
        return float(np.abs(covariance - np.eye(width)).max(initial=0))

    def _whiten(self, codes: pa.ListArray) -> np.ndarray:
        return self.centre.subtract(codes) @ self.components.T / np.sqrt(self.variances)

    def _lists(self, codes: pa.ListArray) -> pa.ListArray:
        return tasks.as_lists(
            self._whiten(codes).ravel(), np.full(len(codes), len(self.variances))
        )


def _sum_codes(batches: tasks.Batches) -> tasks.Batches:
    """Sum each slice by dimension, adding high and low 32 bits separately to avoid overflow."""
    for batch in tasks.sliced(batches, "codes"):
        codes = tasks.as_matrix(batch["codes"])
        high, low = (
            half.sum(axis=0).astype(object) for half in (codes >> 32, codes & 2**32 - 1)
        )
        sums = pa.array(high * 2**32 + low, pa.decimal128(38, 0))
        yield pa.record_batch({"at": np.arange(len(sums)), "sum": sums})


def _compute_scatter_matrix(
    vectors: DataFrame, prepare: Callable[[pa.ListArray], np.ndarray], width: int
) -> np.ndarray:
    """Sum the outer products of the vectors after applying ``prepare``."""
    sum_partition = partial(_sum_outer_products, prepare, width)
    partials = tasks.map_batches(
        vectors.select("codes"), sum_partition, "cell long, value double"
    )
    sums = partials.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    upper = np.zeros((width, width))
    upper.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    return upper + np.triu(upper, 1).T


def _sum_outer_products(
    prepare: Callable[[pa.ListArray], np.ndarray], width: int, batches: tasks.Batches
) -> tasks.Batches:
    scatter = np.zeros((width, width))
    for batch in tasks.sliced(batches, "codes"):
        matrix = prepare(batch["codes"])
        scatter += matrix.T @ matrix
    flat_indices = np.flatnonzero(np.triu(scatter))
    yield pa.record_batch({"cell": flat_indices, "value": scatter.flat[flat_indices]})
