"""Exact percentiles, interpolated linearly at zero-based position ``p * (n - 1)``.

Unlike Spark's ``percentile``, these do not collect all of a group's distinct values in one task.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.running import RunningSum, with_running_sums
from tallyglass.operators.selection import OrderStatistics, order_statistics


def percentiles(
    df: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return each column's percentiles over the whole table, as ``None`` if it has no values."""
    if not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"Percentiles are fractions from 0 to 1, not {fractions}")

    def get_adjacent_positions(count: int) -> set[int]:
        return {
            round_fn(p * (count - 1))
            for p in fractions
            for round_fn in (math.floor, math.ceil)
        }

    def interpolate(stats: OrderStatistics, fraction: float) -> float | None:
        if not stats.count:
            return None
        position = fraction * (stats.count - 1)
        low = stats.value_at(math.floor(position))
        high = stats.value_at(math.ceil(position))
        return low if low == high else low + position % 1 * (high - low)

    return {
        column: [interpolate(stats, fraction) for fraction in fractions]
        for column, stats in order_statistics(
            df, columns, get_adjacent_positions
        ).items()
    }


def percentile(df: DataFrame, column: str, fraction: float) -> float | None:
    """Return a single percentile of a column over the whole table."""
    return percentiles(df, [column], [fraction])[column][0]


def percentiles_by_group(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    fractions: Mapping[str, float],
    *,
    weight: str | None = None,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``value_count``, each named percentile and the extra aggregates ``also`` per group.

    ``weight`` is an optional frequency weight column. Pre-aggregating duplicate values and passing
    their count is much cheaper when there are few groups and many repeated values.
    """
    frequency = F.when(
        F.col(value_col).isNotNull(), F.col(weight) if weight else F.lit(1)
    )
    running_count = RunningSum("_values", frequency, len(by))
    start = F.col(running_count.before)
    count = F.col(running_count.total)

    def value_at(position: Column) -> Column:
        in_range = (start <= position) & (position < start + frequency)
        return F.max(F.when(in_range, F.col(value_col).cast("double")))

    def interpolate(fraction: float) -> Column:
        position = (count - 1) * float(fraction)
        low = value_at(F.floor(position))
        high = value_at(F.ceil(position))
        return F.when(low == high, low).otherwise(
            low + F.max(position % 1) * (high - low)
        )

    return (
        with_running_sums(df, [*by, value_col], [running_count])
        .groupBy(*by)
        .agg(
            F.max(count).alias("value_count"),
            *(
                interpolate(fraction).alias(name)
                for name, fraction in fractions.items()
            ),
            *also,
        )
    )
