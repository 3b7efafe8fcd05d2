"""The Hodges-Lehmann estimate of the location shift between two groups, with a confidence interval.

The estimate is the median of all pairwise differences between the groups, and the confidence bounds
are two more order statistics of those differences (Hodges and Lehmann, 1963). All are computed
exactly, without materialising the pairs.

A bounded-size histogram of each group gives initial bounds for each target difference. Each pass
over the distinct values then counts the pairs at or below a set of pivots, narrowing every search
interval sixteenfold. A pass is one range-partitioned sort: the first group's values, offset by each
pivot, are merged with the second's, and a running count gives the number of second-group values at
or above each one.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyglass.functions.columns import array_literal
from tallyglass.operators.running import RunningSum, with_running_sums
from tallyglass.sources.tables import inline_table, stage

BINS_PER_LOG_UNIT = 128
PARTS_PER_PASS = 16

# Critical z-value for a 95% confidence interval.
Z_95 = Fraction("1.96")

_RESULT = (
    "feature string, n1 bigint, n2 bigint, shift double, ci_low bigint, ci_high bigint"
)


class _Histogram(NamedTuple):
    """The minimum, maximum and size of each of a group's bins, in ascending order."""

    lows: Sequence[int] = ()
    highs: Sequence[int] = ()
    sizes: Sequence[int] = ()


def hodges_lehmann(
    rows: DataFrame,
    features: Mapping[str, str],
    group_col: str,
    first: object,
    second: object,
    z: Fraction = Z_95,
) -> DataFrame:
    """Estimate the shift of group ``first`` relative to ``second`` per labelled integer column.

    Returns one row per label: ``feature``, the sample sizes ``n1`` and ``n2``, ``shift``,
    ``ci_low`` and ``ci_high``. The confidence interval inverts the rank test at critical value
    ``z``, without a tie correction. It is null if the groups are too small, and the shift is also
    null if either group is empty.
    """
    if not all(
        isinstance(rows.schema[name].dataType, IntegralType)
        for name in features.values()
    ):
        raise TypeError(
            "Only integer columns can be compared; scale and round others first"
        )
    is_first = F.when(F.col(group_col) == first, True).when(
        F.col(group_col) == second, False
    )
    feature_values = F.posexplode(F.array(*features.values()).cast("array<bigint>"))
    values = (
        rows.select(is_first, feature_values)
        .toDF("is_first", "feature", "value")
        .dropna()
    )
    counts = stage(values.groupBy("feature", "is_first", "value").count())

    histograms = _build_histograms(counts, len(features))
    sizes = [(sum(hist1.sizes), sum(hist2.sizes)) for hist1, hist2 in histograms]
    ranks = [_target_ranks(n1, n2, Fraction(z)) for n1, n2 in sizes]
    differences = _find_differences_at_ranks(counts, histograms, ranks)
    results = []
    for feature, label in enumerate(features):
        median_low, median_high, ci_low, ci_high = (
            differences.get((feature, rank)) for rank in ranks[feature]
        )
        shift = None if median_low is None else (median_low + median_high) / 2
        results.append((label, *sizes[feature], shift, ci_low, ci_high))
    return inline_table(rows.sparkSession, results, _RESULT)


def _target_ranks(n1: int, n2: int, z: Fraction) -> tuple[int | None, ...]:
    """Return the one-based ranks of the two middle differences and the confidence bounds."""
    num_pairs = n1 * n2
    if not num_pairs:
        return (None,) * 4
    width_squared = z * z * num_pairs * (n1 + n2 + 1) / 3
    k = (num_pairs - math.isqrt(math.ceil(width_squared) - 1) - 1) // 2
    return (
        (num_pairs + 1) // 2,
        num_pairs // 2 + 1,
        *((k, num_pairs + 1 - k) if k > 0 else (None, None)),
    )


def _build_histograms(
    counts: DataFrame, num_features: int
) -> list[tuple[_Histogram, _Histogram]]:
    """Build both groups' histograms for each feature. 64-bit values need at most 11,200 bins."""
    bin_index = F.expr(
        f"floor(signum(value) * ln(1 + abs(double(value))) * {BINS_PER_LOG_UNIT})"
    )
    bins_df = counts.groupBy("feature", "is_first", bin_index).agg(
        F.array(F.min("value"), F.max("value"), F.sum("count")).alias("bin")
    )
    group_bins = (
        bins_df.groupBy("feature", "is_first")
        .agg(F.sort_array(F.collect_list("bin")))
        .collect()
    )
    histograms = {
        (feature, is_first): _Histogram(*zip(*bins))
        for feature, is_first, bins in group_bins
    }
    empty = _Histogram()
    return [
        (histograms.get((i, True), empty), histograms.get((i, False), empty))
        for i in range(num_features)
    ]


def _find_differences_at_ranks(
    counts: DataFrame,
    histograms: Sequence[tuple[_Histogram, _Histogram]],
    ranks: Sequence[Sequence[int | None]],
) -> dict[tuple[int, int], int]:
    """Return the pairwise difference at each target rank, keyed by (feature, rank)."""
    intervals = {
        (feature, rank): _difference_bounds(*histograms[feature], rank)
        for feature, feature_ranks in enumerate(ranks)
        for rank in set(feature_ranks) - {None}
    }
    non_empty = [hist for pair in histograms for hist in pair if hist.sizes]
    may_overflow = any(
        max(-h.lows[0], h.highs[-1], sum(h.sizes) ** 2) >= 2**61 for h in non_empty
    )
    while unresolved := {
        key: bounds for key, bounds in intervals.items() if bounds[0] < bounds[1]
    }:
        pivots = [set() for _ in ranks]
        for (feature, _), (low, high) in unresolved.items():
            step = (high - low) // PARTS_PER_PASS + 1
            pivots[feature].update(range(low + step - 1, high, step))
        pair_counts = _count_differences_up_to(
            counts, pivots, "decimal(21,0)" if may_overflow else "bigint"
        )
        for (feature, rank), (low, high) in unresolved.items():
            lower_bounds = [
                pivot + 1
                for pivot in pivots[feature]
                if pair_counts[feature, pivot] < rank
            ]
            upper_bounds = [
                pivot
                for pivot in pivots[feature]
                if pair_counts[feature, pivot] >= rank
            ]
            intervals[feature, rank] = max([low, *lower_bounds]), min(
                [high, *upper_bounds]
            )
    return {key: low for key, (low, _) in intervals.items()}


def _difference_bounds(
    first: _Histogram, second: _Histogram, rank: int
) -> tuple[int, int]:
    """Return lower and upper bounds on the difference at ``rank``, using the bin bounds."""
    suffix_sums = [*accumulate(second.sizes[::-1], initial=0)][::-1]

    def bisect_difference(xs: Sequence[int], ys: Sequence[int]) -> int:
        low, high = xs[0] - ys[-1], xs[-1] - ys[0]
        while low < high:
            mid = (low + high) // 2
            num_pairs = sum(
                n * suffix_sums[bisect_left(ys, x - mid)]
                for x, n in zip(xs, first.sizes)
            )
            low, high = (mid + 1, high) if num_pairs < rank else (low, mid)
        return low

    return bisect_difference(first.lows, second.highs), bisect_difference(
        first.highs, second.lows
    )


def _count_differences_up_to(
    counts: DataFrame, pivots: Sequence[set[int]], kind: str
) -> dict[tuple[int, int], int]:
    """Count the differences at or below each pivot per feature, computing in SQL type ``kind``."""
    feature_pivots = array_literal(
        [sorted(pivot_set) for pivot_set in pivots], f"array<{kind}>"
    )[F.col("feature")]
    is_first = F.col("is_first")
    count = F.col("count")
    shifted = (
        counts.filter(F.size(feature_pivots) > 0)
        .withColumn("trial", F.explode_outer(F.when(is_first, feature_pivots)))
        .withColumn("value", F.coalesce(F.col("value") - F.col("trial"), "value"))
    )
    second_count = RunningSum("seconds", F.when(~is_first, count), group_keys=1)
    cumulative = with_running_sums(
        shifted, ["feature", "value", ~is_first], [second_count]
    ).filter(is_first)
    num_pairs = F.sum(
        count.cast(kind) * (F.col(second_count.total) - F.col(second_count.before))
    )
    pair_counts = cumulative.groupBy("feature", "trial").agg(num_pairs).collect()
    return {(feature, int(pivot)): int(total) for feature, pivot, total in pair_counts}
