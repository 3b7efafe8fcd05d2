"""Contingency tables and Pearson's chi-square test of independence.

Rows with a null in either column are dropped, and only levels in the remaining rows are counted.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.distributions import chi_square_tail
from tallyglass.functions.numbers import or_zero, sum_or_zero
from tallyglass.session import cut_lineage

# The chi-square approximation is considered unreliable if any expected count is below this.
MIN_EXPECTED = 5
MAX_COLUMN_LEVELS = 10_000


def count_cells(df: DataFrame, row_var: str, col_var: str) -> DataFrame:
    """Count rows per pair of levels as ``observed``, materialising the non-empty cells for reuse."""
    non_null_df = df.dropna(subset=[row_var, col_var])
    return cut_lineage(
        non_null_df.groupBy(row_var, col_var).agg(F.count("*").alias("observed"))
    )


def expected_counts(
    cells: DataFrame, max_column_levels: int = MAX_COLUMN_LEVELS
) -> DataFrame:
    """Return ``observed``, ``expected`` and ``low_expected`` for every cell, including empty ones.

    Each row level is paired with an array of all column levels, so exceeding ``max_column_levels``
    raises ``ValueError``. :func:`chi_square_test` has no such limit.
    """
    row_var, col_var, _ = cells.columns
    total, num_levels = cells.agg(
        sum_or_zero("observed"), F.count_distinct(col_var)
    ).first()
    if num_levels > max_column_levels:
        raise ValueError(
            f"{col_var} has {num_levels} levels, too many for the columns of a table"
        )
    col_totals = (
        _marginal_totals(cells, col_var, "_column_total")
        .agg(F.collect_list(F.struct("*")))
        .scalar()
    )
    expected = F.col("_row_total").cast("double") * F.col("_column_total") / total
    return (
        _marginal_totals(cells, row_var, "_row_total")
        .withColumn("_columns", col_totals)
        .select(row_var, "_row_total", F.inline("_columns"))
        .join(cells, [row_var, col_var], "left")
        .select(
            row_var,
            col_var,
            or_zero("observed").alias("observed"),
            expected.alias("expected"),
        )
        .withColumn("low_expected", F.col("expected") < MIN_EXPECTED)
    )


def chi_square_test(cells: DataFrame) -> DataFrame:
    """Test two columns for independence, always returning a single row.

    Returns ``row_count``, ``dof``, ``chi2_uncorrected``, ``chi2`` (with Yates's correction on a 2x2
    table), its ``p_value`` and ``low_expected_count``. If either variable has a single level, there
    is no evidence of dependence: the statistics are 0 and the p-value is 1.

    Empty cells are never materialised. Each contributes its expected count to the statistic, and
    these sum to the total minus the expected counts of the non-empty cells.
    """
    row_var, col_var, _ = cells.columns
    total, num_nonempty, num_row_levels, num_col_levels = cells.agg(
        sum_or_zero("observed"),
        F.count("*"),
        F.count_distinct(row_var),
        F.count_distinct(col_var),
    ).first()
    dof = max(num_row_levels - 1, 0) * max(num_col_levels - 1, 0)

    expected = F.col("_row_total").cast("double") * F.col("_column_total") / total
    abs_diff = F.abs(F.col("observed") - expected)
    uncorrected = F.sum(abs_diff * abs_diff / expected) if dof else F.lit(0.0)
    if num_nonempty < num_row_levels * num_col_levels:
        uncorrected += total - F.sum(expected)
    # In a 2x2 table, |observed - expected| is the same for all four cells, including empty ones.
    yates_corrected = uncorrected * F.pow(
        1 - 0.5 / F.greatest(F.max(abs_diff), F.lit(0.5)), 2
    )
    min_expected = F.try_divide(
        F.min("_row_total").cast("double") * F.min("_column_total"), F.lit(total)
    )
    return (
        cells.join(_marginal_totals(cells, row_var, "_row_total"), row_var)
        .join(_marginal_totals(cells, col_var, "_column_total"), col_var)
        .agg(
            F.lit(total).cast("bigint").alias("row_count"),
            F.lit(dof).cast("bigint").alias("dof"),
            uncorrected.alias("chi2_uncorrected"),
            (yates_corrected if dof == 1 else uncorrected).alias("chi2"),
            F.coalesce(min_expected < MIN_EXPECTED, F.lit(False)).alias(
                "low_expected_count"
            ),
        )
        .withColumn("p_value", chi_square_tail("chi2", "dof") if dof else F.lit(1.0))
    )


def _marginal_totals(cells: DataFrame, key_col: str, output_col: str) -> DataFrame:
    return cells.groupBy(key_col).agg(F.sum("observed").alias(output_col))
