"""Exact tests of independence for any number of contingency tables, valid even for sparse cells.

Conditional on both margins, the p-value is the probability under independence of a table no more
probable than the observed one (Fisher, 1935; Freeman and Halton, 1951). For any 2x2 table, and for
larger ones with small counts, all tables with those margins are enumerated. Otherwise, seeded Monte
Carlo sampling of tables replaces row permutations, at a cost independent of the row count.

Identical tables are deduplicated, and each test is split into chunks distributed across tasks.
"""

from collections.abc import Sequence
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import or_zero
from tallyglass.operators import exact_tasks
from tallyglass.operators.contingency import MIN_EXPECTED
from tallyglass.operators.skew import Lookup
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.tables import stage

cloudpickle.register_pickle_by_value(exact_tasks)

# The standard error of a Monte Carlo p-value is sqrt(p (1 - p) / DRAWS).
DRAWS = 3 * 2**14
MAX_CELLS = 10_000


def exact_tests(
    cells: DataFrame,
    by: Sequence[str] = (),
    draws: int = DRAWS,
    seed: int = 0,
    max_cells: int = MAX_CELLS,
) -> DataFrame:
    """Run an exact test for each ``by`` group with at least two levels of both variables.

    ``cells`` has the ``by`` columns, two categorical columns and ``observed``, with one row per
    non-empty cell, as returned by ``count_cells``. It is read twice. Raises ``ValueError`` if a
    table has more than ``max_cells`` non-empty cells.

    Returns one row per group with ``row_count``, ``dof``, ``low_expected_count`` (whether an
    expected count is too low for a chi-square test), ``p_value`` and ``is_exact``. The p-value is
    deterministic for a given table and ``seed``.
    """
    (cell_count,) = cells.groupBy(*by).count().agg(or_zero(F.max("count"))).first()
    if cell_count > max_cells:
        raise ValueError(
            f"A table has {cell_count} filled cells, too many for an exact test"
        )
    tables = stage(_build_contingency_tables(cells, by))

    chunk_schema = "table string, share long"
    weight_schema = f"{chunk_schema}, extreme double, total double, is_exact boolean"
    p_value = F.least(F.sum("extreme") / F.sum("total"), F.lit(1.0))
    results = (
        tables.select("table")
        .distinct()
        .mapInArrow(partial(exact_tasks.deal_shares, draws), chunk_schema)
        .repartition(get_shuffle_partitions(cells.sparkSession), "table", "share")
        .mapInArrow(partial(exact_tasks.weigh_shares, draws, seed), weight_schema)
        .groupBy("table")
        .agg(p_value.alias("p_value"), F.every("is_exact").alias("is_exact"))
    )
    return Lookup.of(results, ["table"]).join_to(tables).drop("table")


def _build_contingency_tables(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's summary statistics and ``table`` as JSON (row, column, count) triples."""
    row, column = cells.drop(*by, "observed").columns
    cell_struct = F.struct(
        F.col(row).alias("row"), F.col(column).alias("column"), "observed"
    )
    levels = {
        f"{axis}s": F.array_distinct(F.col("cells")[axis]) for axis in ("row", "column")
    }

    def sum_counts(cell_array: Column | str) -> Column:
        return F.aggregate(
            cell_array, F.lit(0).cast("long"), lambda acc, cell: acc + cell.observed
        )

    def min_margin(axis: str) -> Column:
        def marginal_total(level: Column) -> Column:
            return sum_counts(F.filter("cells", lambda cell: cell[axis] == level))

        return F.array_min(F.transform(f"{axis}s", marginal_total)).cast(
            "decimal(19,0)"
        )

    def encode_cell(cell: Column) -> Column:
        indices = (
            F.array_position(f"{axis}s", cell[axis]) for axis in ("row", "column")
        )
        return F.array(*indices, cell.observed)

    is_sparse = min_margin("row") * min_margin("column") < MIN_EXPECTED * sum_counts(
        "cells"
    )
    return (
        cells.groupBy(*by)
        .agg(F.sort_array(F.collect_list(cell_struct)).alias("cells"))
        .withColumns(levels)
        .filter((F.size("rows") > 1) & (F.size("columns") > 1))
        .select(
            *by,
            sum_counts("cells").alias("row_count"),
            ((F.size("rows") - 1).cast("long") * (F.size("columns") - 1)).alias("dof"),
            is_sparse.alias("low_expected_count"),
            F.to_json(F.transform("cells", encode_cell)).alias("table"),
        )
    )
