"""Iteratively remove z-score outliers until none remain (sigma clipping)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.profiling import value_histograms
from tallyglass.session import cut_lineage
from tallyglass.sources.tables import inline_table

RESULT_SCHEMA = """
    column_name string, steps int, kept_count bigint, removed_count bigint, mean_value double,
    stddev_value double, min_value bigint, max_value bigint"""

Range = tuple[int, int]


@dataclass(frozen=True)
class _Summary:
    """Exact integer summary statistics, so that rounding errors never cause a value to be trimmed."""

    count: int
    total: int
    squares: int
    low: int
    high: int

    def variance(self) -> Fraction | None:
        """Return the sample variance, or None for fewer than two values."""
        if self.count < 2:
            return None
        return Fraction(
            self.count * self.squares - self.total**2, self.count * (self.count - 1)
        )

    def typical_range(self, z_threshold: float) -> Range:
        """Return the value range clipped to ``z_threshold`` standard deviations from the mean."""
        margin_squared = (self.variance() or 0) * (
            Fraction(z_threshold) * self.count
        ) ** 2
        margin = math.isqrt(math.floor(margin_squared))
        low = math.ceil(Fraction(self.total - margin, self.count))
        high = math.floor(Fraction(self.total + margin, self.count))
        return max(low, self.low), min(high, self.high)


def trim_outliers(
    df: DataFrame, columns: Sequence[str], z_threshold: float = 3
) -> DataFrame:
    """Trim each integer column independently and return one row of summary statistics per column.

    Each iteration removes values strictly more than ``z_threshold`` sample standard deviations from
    the mean of the remaining values. ``steps`` counts the iterations that removed any. The table is
    scanned once: all iterations run on its histogram.
    """
    if z_threshold < 1:
        raise ValueError("Trimming closer than one deviation can remove every value")
    histogram = value_histograms(df, {column: column for column in columns}).dropna()
    summarise = partial(_summarise, cut_lineage(histogram))
    initial_stats = summarise(dict.fromkeys(columns, (-(2**63), 2**63 - 1)))
    current_stats, steps = dict(initial_stats), dict.fromkeys(columns, 0)
    while narrowed_ranges := {
        column: bounds
        for column, summary in current_stats.items()
        if (bounds := summary.typical_range(z_threshold)) != (summary.low, summary.high)
    }:
        current_stats |= summarise(narrowed_ranges)
        steps |= {column: steps[column] + 1 for column in narrowed_ranges}

    def build_result_row(column: str) -> tuple:
        if column not in current_stats:
            return column, 0, 0, 0, None, None, None, None
        stats = current_stats[column]
        variance = current_stats[column].variance()
        stddev = None if variance is None else math.sqrt(variance)
        counts = steps[column], stats.count, initial_stats[column].count - stats.count
        return column, *counts, stats.total / stats.count, stddev, stats.low, stats.high

    return inline_table(
        df.sparkSession, [build_result_row(column) for column in columns], RESULT_SCHEMA
    )


def _summarise(
    histogram: DataFrame, ranges: Mapping[str, Range]
) -> dict[str, _Summary]:
    """Compute summary statistics for each column's values within its range.

    The sum of squares is built from each value's upper and lower 32 bits to avoid decimal overflow.
    """
    value = F.col("value").cast("bigint")
    count = F.col("count").cast("decimal(38,0)")
    upper = F.shiftright(value, 32)
    lower = value.bitwiseAND(2**32 - 1)
    in_range = F.coalesce(
        *(
            F.when(F.col("label") == name, value.between(*bounds))
            for name, bounds in ranges.items()
        )
    )
    products = [count * upper * upper, count * upper * lower, count * lower * lower]
    sums = map(F.sum, [count, count * value, *products])
    stats_df = (
        histogram.filter(in_range)
        .groupBy("label")
        .agg(F.min(value), F.max(value), *sums)
    )
    summaries = {}
    for label, *stats in stats_df.collect():
        low, high, num_values, total, upper_squares, cross_terms, lower_squares = map(
            int, stats
        )
        sum_of_squares = (upper_squares << 64) + (cross_terms << 33) + lower_squares
        summaries[label] = _Summary(num_values, total, sum_of_squares, low, high)
    return summaries
