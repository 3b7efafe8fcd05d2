"""Exact ranks and equal-sized tiles, over a whole table or within groups of any size.

The results match Spark's ``row_number``, ``rank``, ``percent_rank`` and ``ntile`` with nulls last,
without requiring a whole group to fit in one task.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tallyglass.functions.columns import array_literal
from tallyglass.operators.running import RunningSum, with_running_sums
from tallyglass.operators.selection import order_statistics


def with_ranks(
    df: DataFrame,
    value_col: str,
    *,
    by: Sequence[str] = (),
    descending: bool = False,
    tiebreak: Sequence[str] = (),
    weight: str | None = None,
) -> DataFrame:
    """Rank rows by the numeric ``value_col`` within each ``by`` group. Nulls tie for last.

    Adds ``rank`` (ties share the minimum rank and leave gaps), ``tie_size`` (rows with that value),
    ``position`` (1-based, with ties ordered by ``tiebreak``) and ``ranked_count`` (rows in the
    group). ``weight`` is an optional frequency weight column.
    """
    sort_keys = [*by, *_nulls_last(df, value_col, descending)]
    frequency = F.col(weight) if weight else F.lit(1)
    group_count = RunningSum("_in_group", frequency, len(by))
    tie_count = RunningSum("_in_tie", frequency, len(sort_keys))
    position = F.col(group_count.before) + 1
    return with_running_sums(
        df, [*sort_keys, *tiebreak], [group_count, tie_count]
    ).select(
        *df.columns,
        (position - F.col(tie_count.before)).alias("rank"),
        F.col(tie_count.total).alias("tie_size"),
        position.alias("position"),
        F.col(group_count.total).alias("ranked_count"),
    )


def centred_rank() -> Column:
    """Compute the tie-averaged rank minus the group's mean rank from :func:`with_ranks` output."""
    return F.col("rank") - 1 + (F.col("tie_size") - F.col("ranked_count")) / 2


def percent_rank() -> Column:
    """Compute the fraction of the group's other rows that rank before each row.

    Requires the columns added by :func:`with_ranks`.
    """
    return (F.col("rank") - 1) / F.greatest(F.col("ranked_count") - 1, F.lit(1))


def tile(n_tiles: int) -> Column:
    """Compute the 1-based tile from :func:`with_ranks` output. Earlier tiles get the extra rows."""
    return _tile_for_index(F.col("position") - 1, F.col("ranked_count"), n_tiles)


def with_tiles(
    df: DataFrame,
    value_col: str,
    n_tiles: int,
    *,
    descending: bool = False,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Split a table into equal-sized tiles by ``value_col`` and add a 1-based ``tile`` column.

    Equivalent to :func:`with_ranks` followed by :func:`tile`, but avoids a global sort by comparing
    each value with the tile boundaries. Only rows whose tied values span a boundary are sorted.
    """
    value = F.nanvl(F.col(value_col).cast("double"), F.lit(None))
    keyed = df.withColumn(
        "_key", F.coalesce(-value if descending else value, F.lit(math.inf))
    )

    def get_end_positions(count: int) -> list[int]:
        size, remainder = divmod(count, n_tiles)
        return [
            index * size + min(index, remainder) - 1 for index in range(1, n_tiles + 1)
        ]

    stats = order_statistics(keyed, ["_key"], get_end_positions)["_key"]
    bounds = sorted(stats.runs.items())
    cases = (
        F.when(F.col("_key") <= run.high, n)
        for n, (_, run) in enumerate(bounds, start=1)
    )
    tile_by_value = F.coalesce(*cases, F.lit(n_tiles)).alias("tile")
    tie_starts = {
        run.low: run.start for end, run in bounds if run.start + run.size > end + 1
    }
    if not tie_starts:
        return keyed.select(*df.columns, tile_by_value)

    tie_count = RunningSum("_in_run", F.lit(1), 1)
    sort_keys = ["_key", *_nulls_last(df, value_col, descending), *tiebreak]
    run = F.array_position(
        array_literal(list(tie_starts), "double"), F.col("_key")
    ).cast("int")
    index = array_literal(list(tie_starts.values()), "bigint")[run - 1] + F.col(
        tie_count.before
    )
    tile_by_position = _tile_for_index(index, F.lit(stats.count), n_tiles).alias("tile")
    tied = with_running_sums(keyed.filter(run > 0), sort_keys, [tie_count])
    untied = keyed.filter(run == 0).select(*df.columns, tile_by_value)
    return untied.unionByName(tied.select(*df.columns, tile_by_position))


def _nulls_last(df: DataFrame, value_col: str, descending: bool) -> list[Column]:
    """Build ascending sort keys that order a numeric column with nulls last.

    Descending integers use bitwise NOT because negation can overflow.
    """
    key = F.col(value_col)
    if descending:
        key = (
            F.bitwise_not(key)
            if isinstance(df.schema[value_col].dataType, IntegralType)
            else -key
        )
    return [F.col(value_col).isNull(), key]


def _tile_for_index(index: Column, count: Column, n_tiles: int) -> Column:
    def int_div(dividend: Column, divisor: Column) -> Column:
        return F.call_function("div", dividend.cast("bigint"), divisor.cast("bigint"))

    size = int_div(count, F.lit(n_tiles))
    remainder = count % n_tiles
    in_larger_tile = index < remainder * (size + 1)
    tile_index = F.when(in_larger_tile, int_div(index, size + 1))
    return (tile_index.otherwise(int_div(index - remainder, size)) + 1).cast("int")
