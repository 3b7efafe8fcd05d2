"""Rank sums and the tests built on them: Kruskal-Wallis and Mann-Whitney.

Rows are pre-aggregated by value and group, so only distinct values are ranked. With ``by``, one
test runs per key and all tests share the same passes; a test with no input rows has no result row.
Without ``by``, the tests always return one row. ``weight`` is an optional frequency weight column,
which lets several results reuse one pre-aggregated table.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.distributions import chi_square_tail, two_sided_normal_tail
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.operators.ranking import centred_rank, with_ranks


def rank_sums(
    df: DataFrame,
    group_col: str,
    value_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rank all rows by ``value_col``, ascending with nulls last, and sum the ranks of each group.

    Returns the ``by`` columns, ``group_col`` and:

    - ``group_size``, and ``ranked_count``, the total size of all groups;
    - ``rank_sum``, with ties at their minimum rank, as a decimal to avoid 64-bit overflow;
    - ``rank_excess``, the sum of average ranks minus its expected value under the null hypothesis;
    - ``rank_spread``, the sum of squared deviations of average ranks from their mean.
    """
    count_expr = F.sum(weight) if weight else F.count("*")
    counts = df.groupBy(*by, value_col, group_col).agg(count_expr.alias("_copies"))
    frequency = F.col("_copies")
    return (
        with_ranks(counts, value_col, by=by, tiebreak=[group_col], weight="_copies")
        .groupBy(*by, group_col)
        .agg(
            F.sum(frequency).alias("group_size"),
            F.max("ranked_count").alias("ranked_count"),
            F.sum(frequency * F.col("rank").cast("decimal(19,0)")).alias("rank_sum"),
            F.sum(frequency * centred_rank()).alias("rank_excess"),
            F.sum(frequency * F.pow(centred_rank(), 2)).alias("rank_spread"),
        )
    )


def h_min_rank() -> Column:
    """Aggregate :func:`rank_sums` output into ``12 / (N (N + 1)) * sum(R^2 / n) - 3 (N + 1)``.

    To avoid catastrophic cancellation, uses each R's exact deviation from ``n (N + 1) / 2``.
    """
    size = F.col("group_size")
    count = F.sum("group_size")
    twice_expected = size.cast("decimal(19,0)") * (F.col("ranked_count") + 1)
    deviation = (2 * F.col("rank_sum") - twice_expected).cast("double") / 2
    return (
        12
        * (F.sum(deviation * deviation / size) / (count + 1) + F.sum(deviation))
        / count
    )


def kruskal_wallis(
    df: DataFrame,
    group_col: str,
    value_col: str,
    by: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Test whether ``value_col`` differs between groups (Kruskal and Wallis, JASA 1952).

    Drops rows with a missing group or value. Returns ``row_count``, ``group_count``, the
    tie-corrected statistic ``h``, ``dof`` and ``p_value``. ``h_min_rank`` is the uncorrected
    statistic with ties at their minimum rank, as in SQL's ``RANK``; many ties bias it and can make
    it negative.
    """
    sums = rank_sums(
        df.dropna(subset=[group_col, value_col]), group_col, value_col, by, weight
    )
    size = F.col("group_size")
    count = sum_or_zero("group_size")
    n_groups = F.count("*")
    # Computing H from the between-group share of rank variance already accounts for ties.
    ss_between = F.sum(F.pow("rank_excess", 2) / size)
    h = F.try_divide((count - 1) * ss_between, F.sum("rank_spread"))
    return (
        sums.groupBy(*by)
        .agg(
            count.alias("row_count"),
            n_groups.alias("group_count"),
            F.when(n_groups > 1, h_min_rank()).alias("h_min_rank"),
            F.when(n_groups > 1, h).alias("h"),
            F.when(n_groups > 1, n_groups - 1).alias("dof"),
        )
        .withColumn("p_value", chi_square_tail("h", "dof"))
    )


def mann_whitney(
    df: DataFrame,
    group_col: str,
    value_col: str,
    first: object,
    second: object,
    by: Sequence[str] = (),
) -> DataFrame:
    """Test whether ``value_col`` differs between the groups ``first`` and ``second``.

    Returns their sizes ``n1`` and ``n2``, the first group's ``u``, the tie-corrected ``z`` without
    continuity correction and its two-sided ``p_value`` (Mann and Whitney, 1947).
    """
    samples = df.filter(F.col(group_col).isin(first, second)).dropna(subset=[value_col])
    is_first = F.col(group_col) == first
    totals = (
        rank_sums(samples, group_col, value_col, by)
        .groupBy(*by)
        .agg(
            sum_or_zero(F.when(is_first, F.col("group_size"))).alias("n1"),
            sum_or_zero(F.when(~is_first, F.col("group_size"))).alias("n2"),
            sum_or_zero(F.when(is_first, F.col("rank_excess"))).alias("excess"),
            F.sum("rank_spread").alias("spread"),
        )
    )
    n1 = F.col("n1").cast("double")
    n2 = F.col("n2").cast("double")
    variance = F.try_divide(n1 * n2 * F.col("spread"), (n1 + n2) * (n1 + n2 - 1))
    return totals.select(
        *by,
        "n1",
        "n2",
        (F.col("excess") + n1 * n2 / 2).alias("u"),
        F.try_divide("excess", F.sqrt(variance)).alias("z"),
    ).withColumn("p_value", two_sided_normal_tail("z"))
