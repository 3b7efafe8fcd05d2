"""Exact order statistics of whole columns, without sorting or shuffling their rows.

The first pass builds a histogram with logarithmic bins. Each later pass subdivides only the bins
that contain a target position, until each of those has a single distinct value. Count data usually
takes two passes, and a trillion distinct doubles take four. Only bin counts leave the executors,
and the number of bins does not depend on the row count.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.columns import array_literal

BINS_PER_LOG_UNIT = 32
FINE_BINS = 2**16


class Bin(NamedTuple):
    """A histogram bin of ``size`` values in ``[low, high]``, from sorted position ``start``."""

    column: int
    start: int
    size: int
    low: float
    high: float


@dataclass(frozen=True)
class OrderStatistics:
    """A column's value count and the run of equal values at each requested zero-based position."""

    count: int
    runs: dict[int, Bin]

    def value_at(self, position: int) -> float:
        """Return the value at one of the requested positions."""
        return self.runs[position].low


def order_statistics(
    rows: DataFrame,
    columns: Sequence[str],
    get_positions: Callable[[int], Iterable[int]],
) -> dict[str, OrderStatistics]:
    """Find values by their sorted position in each column, skipping nulls and NaNs.

    ``get_positions`` receives each non-empty column's value count and returns the target positions.
    """
    value_array = F.array(*columns).cast("array<double>")
    values = rows.select(F.posexplode(value_array).alias("column", "value")).dropna()
    bins = _build_coarse_bins(values)
    counts = [
        sum(bin_.size for bin_ in bins if bin_.column == i) for i in range(len(columns))
    ]
    stats = [OrderStatistics(count, {}) for count in counts]
    targets = [
        (i, pos)
        for i, count in enumerate(counts)
        if count
        for pos in get_positions(count)
    ]

    while True:
        unresolved = defaultdict(list)
        for column, position in targets:
            containing_bin = _find_containing_bin(bins, column, position)
            if containing_bin.low == containing_bin.high:
                stats[column].runs[position] = containing_bin
            else:
                unresolved[containing_bin].append(position)
        if not unresolved:
            return dict(zip(columns, stats))
        bins = _refine_bins(values, unresolved)
        targets = [
            (bin_.column, pos)
            for bin_, positions in unresolved.items()
            for pos in positions
        ]


def _find_containing_bin(bins: Sequence[Bin], column: int, position: int) -> Bin:
    for bin_ in bins:
        if bin_.column == column and bin_.start <= position < bin_.start + bin_.size:
            return bin_
    raise RuntimeError(
        f"No value at position {position}: the rows changed between two passes"
    )


def _build_coarse_bins(values: DataFrame) -> list[Bin]:
    """Return all non-empty logarithmic bins in sorted order."""
    bin_index = F.expr(
        f"floor(signum(value) * ln(1 + abs(value)) * {BINS_PER_LOG_UNIT})"
    )
    bin_counts = _count_bins(values.withColumnRenamed("column", "parent"), bin_index)
    return sorted(Bin(*row) for row in bin_counts.collect())


def _refine_bins(values: DataFrame, targets: Mapping[Bin, Sequence[int]]) -> list[Bin]:
    """Split bins into equal-width sub-bins and return those containing a target, sorted."""
    parents = list(targets)
    cases = " ".join(
        f"WHEN `column` = {column} AND value >= {low!r}D AND value <= {high!r}D THEN {index}"
        for index, (column, _, _, low, high) in enumerate(parents)
    )
    in_range = values.withColumn("parent", F.expr(f"CASE {cases} END")).dropna()

    parent = F.col("parent")
    low = array_literal([bin_.low for bin_ in parents], "double")[parent]
    high = array_literal([bin_.high for bin_ in parents], "double")[parent]
    bin_counts = _count_bins(
        in_range, F.floor((F.col("value") - low) / (high - low) * FINE_BINS)
    )

    offsets = [
        [position - bin_.start for position in targets[bin_]] for bin_ in parents
    ]
    contains_target = F.exists(
        array_literal(offsets, "array<bigint>")[parent],
        lambda offset: (offset - F.col("start")).between(0, F.col("size") - 1),
    )
    return sorted(
        Bin(parents[index].column, parents[index].start + start, *bin_stats)
        for index, start, *bin_stats in bin_counts.filter(contains_target).collect()
    )


def _count_bins(values: DataFrame, bin_index: Column) -> DataFrame:
    """Compute each bin's size, bounds and offset in its ``parent`` (at most 100,000 bins each)."""
    cumulative_size = F.sum("size").over(Window.partitionBy("parent").orderBy("number"))
    return (
        values.groupBy("parent", bin_index.alias("number"))
        .agg(
            F.count("*").alias("size"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
        .select(
            "parent",
            (cumulative_size - F.col("size")).alias("start"),
            "size",
            "low",
            "high",
        )
    )
