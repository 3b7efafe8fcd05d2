"""Z-scores, standardised values and composite scores.

Means and standard deviations are computed once and then applied as literals. Equal inputs therefore
get bit-identical scores in every later pass, which matters when a score is compared with a
percentile of the scores. It also lets a table or stream be scored using another table's statistics.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.aggregates import varies
from tallyglass.functions.numbers import row_sum


@dataclass(frozen=True)
class ColumnScale:
    """A column's mean and standard deviations. The deviations are ``None`` unless it varies."""

    column: str
    mean: float | None
    sample_deviation: float | None
    population_deviation: float | None

    def zscore(self) -> Column:
        """Return the z-score using the sample stddev, or null for a constant column."""
        if self.sample_deviation is None:
            return F.lit(None).cast("double")
        return (F.col(self.column) - self.mean) / self.sample_deviation

    def standardized(self) -> Column:
        """Return the z-score using the population stddev, or 0 for a constant column."""
        if self.population_deviation is None:
            return F.when(F.col(self.column).isNotNull(), 0.0)
        return (F.col(self.column) - self.mean) / self.population_deviation

    def is_outlier(self, threshold: float) -> Column:
        """Return whether the absolute z-score is strictly greater than ``threshold``."""
        return F.abs(self.zscore()) > threshold


def compute_scales(df: DataFrame, columns: Sequence[str]) -> dict[str, ColumnScale]:
    """Compute each column's mean and standard deviations in a single pass, ignoring nulls."""

    def build_stats_expr(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.array(
            F.avg(value),
            F.when(varies(value), F.stddev_samp(value)),
            F.when(varies(value), F.stddev_pop(value)),
        )

    stats_row = df.agg(*map(build_stats_expr, columns)).first()
    return {
        column: ColumnScale(column, *stats) for column, stats in zip(columns, stats_row)
    }


def composite_score(scales: Mapping[str, ColumnScale]) -> Column:
    """Return the unweighted sum of the standardised columns, treating nulls as zero."""
    return row_sum(scale.standardized() for scale in scales.values())
