"""Flag a table's top rows using per-column thresholds or a composite score.

Both models are fitted once and can then be applied to the same table, another table or a stream.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import as_flag
from tallyglass.operators.percentiles import percentile, percentiles
from tallyglass.operators.scaling import ColumnScale, composite_score, compute_scales


@dataclass(frozen=True)
class Thresholds:
    """Per-column thresholds above which a value is classified as high."""

    values: dict[str, float | None]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], quantile: float
    ) -> "Thresholds":
        """Compute each column's threshold as its exact ``quantile``."""
        column_percentiles = percentiles(df, columns, [quantile])
        return cls(
            {column: threshold for column, (threshold,) in column_percentiles.items()}
        )

    def is_high(self, column: str) -> Column:
        """Return whether the value is strictly above its threshold, or null if either is null."""
        return F.col(column) > self.values[column]

    def label(self, column: str) -> Column:
        """Label each value 'High' or 'Low'. Nulls are labelled 'Low'."""
        return F.when(self.is_high(column), "High").otherwise("Low")


@dataclass(frozen=True)
class Scorer:
    """The scaling statistics for a composite score and the threshold for flagging top rows."""

    scales: dict[str, ColumnScale]
    threshold: float | None

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str], quantile: float) -> "Scorer":
        """Fit the column scales, then use the exact ``quantile`` of the scores as the threshold."""
        scales = compute_scales(df, columns)
        scores = df.select(composite_score(scales).alias("score"))
        return cls(scales, percentile(scores, "score", quantile))

    @classmethod
    def from_dict(cls, data: dict) -> "Scorer":
        """Deserialise a scorer from the output of :meth:`as_dict`."""
        scales = {scale["column"]: ColumnScale(**scale) for scale in data["scales"]}
        return cls(scales, data["threshold"])

    def as_dict(self) -> dict:
        """Serialise to a dict, preserving scale order because floating-point sums depend on it."""
        return {
            "scales": [*map(asdict, self.scales.values())],
            "threshold": self.threshold,
        }

    def score(self) -> Column:
        """Return the composite score."""
        return composite_score(self.scales)

    def flag(self) -> Column:
        """Return 1 where the score is at or above the threshold, otherwise 0."""
        return as_flag(self.score() >= self.threshold)
