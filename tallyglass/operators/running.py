"""Running sums over groups of any size.

A window function sorts each group in one task, or the whole table if there are no groups. This
module range-partitions rows into slices of similar size, regardless of where groups end, and sums
each slice independently. Only a group at a slice boundary can continue in another slice. Each slice
has at most two such partial groups (pieces), so the totals that correct their sums are small enough
to broadcast.

The rows are staged once, because three passes read them, and shuffled once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyglass.functions.columns import ColumnOrName, as_column
from tallyglass.functions.numbers import or_zero, sum_or_zero
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.tables import stage

# Tables up to this size fit in a single task, so they skip range partitioning.
SMALL_TABLE_ROWS = 100_000

# There is one slice per shuffle partition, or more if a slice would exceed this many rows.
ROWS_PER_SLICE = 10_000_000
MAX_SLICES = 2**15
SAMPLES_PER_SLICE = 1000
MAX_SAMPLES = 1_000_000

_SLICE = "_slice"


@dataclass(frozen=True, eq=False)
class RunningSum:
    """A running sum of ``amount``, grouped by the first ``group_keys`` sort keys.

    Adds two columns: ``<name>_before``, the sum over preceding rows in the group, and
    ``<name>_total``, over the whole group. Null amounts count as zero and null keys form a group.
    """

    name: str
    amount: Column
    group_keys: int = 0

    @property
    def before(self) -> str:
        """The name of the column that sums the preceding rows."""
        return f"{self.name}_before"

    @property
    def total(self) -> str:
        """The name of the column that sums the whole group."""
        return f"{self.name}_total"


def with_running_sums(
    rows: DataFrame,
    order: Sequence[ColumnOrName],
    sums: Sequence[RunningSum],
    wide_rows: bool = False,
) -> DataFrame:
    """Add running sums ordered by the sort keys ``order``, ascending with nulls first.

    Rows that tie on all keys are accumulated one by one in an unspecified order. ``wide_rows``
    forces range partitioning regardless of row count, for tables with large individual rows.
    """
    # Use a row block ID as the last sort key, so identical rows can be split across slices.
    block_id = F.shiftright(F.monotonically_increasing_id(), 10)
    keyed, keys = _with_sort_key_columns(rows, [*order, block_id])
    staged = stage(keyed.withColumn(_SLICE, F.lit(0)))
    sum_cols = [name for spec in sums for name in (spec.before, spec.total)]
    row_count = staged.count()
    if row_count <= (0 if wide_rows else SMALL_TABLE_ROWS):
        return _sum_within_slices(staged, keys, sums).select(*rows.columns, *sum_cols)

    slices = max(get_shuffle_partitions(rows.sparkSession), row_count // ROWS_PER_SLICE)
    bounds = _Cuts.sample(staged.select(keys), row_count, min(slices, MAX_SLICES))
    piece_cols = {
        depth: f"_piece_{depth}" for depth in sorted({spec.group_keys for spec in sums})
    }
    sliced = bounds.with_slice(staged).withColumns(
        {name: bounds.piece(depth) for depth, name in piece_cols.items()}
    )
    totals = F.struct(*(F.sum(spec.amount).alias(spec.name) for spec in sums))
    partial_totals = sliced.groupBy(*piece_cols.values()).agg(totals.alias("_totals"))

    summed = _sum_within_slices(
        sliced.repartitionById(bounds.count + 1, _SLICE), keys, sums
    )
    for depth, piece in piece_cols.items():
        sums_at_depth = [spec for spec in sums if spec.group_keys == depth]
        grouped = partial_totals.withColumn("_group", bounds.group_of(piece, depth))
        summed = _add_cross_slice_totals(summed, grouped, piece, sums_at_depth)
    return summed.select(*rows.columns, *sum_cols)


class RunningTotal(NamedTuple):
    """An aliased running total expression and the running sums it depends on."""

    column: Column
    sums: Sequence[RunningSum]


def rows_frame_total(name: str, amount: Column, group_keys: int) -> RunningTotal:
    """Build a per-group ``ROWS`` frame total through the current row, treating nulls as zero."""
    running_sum = RunningSum(f"_{name}", amount, group_keys)
    return RunningTotal(
        (F.col(running_sum.before) + or_zero(amount)).alias(name), [running_sum]
    )


def range_frame_total(
    name: str, amount: Column, group_keys: int, tie_keys: int
) -> RunningTotal:
    """Build a per-group ``RANGE`` frame total, which is null until the first non-null value.

    Rows whose first ``tie_keys`` sort keys are equal are ties and get the same total.
    """
    sums = []

    def range_sum(label: str, value: Column) -> Column:
        group_sum = RunningSum(f"_{name}_{label}_in_group", value, group_keys)
        tie_sum = RunningSum(f"_{name}_{label}_in_tie", value, tie_keys)
        sums.extend([group_sum, tie_sum])
        return F.col(group_sum.before) - F.col(tie_sum.before) + F.col(tie_sum.total)

    non_null_count = range_sum("values", amount.isNotNull().cast("int"))
    return RunningTotal(
        F.when(non_null_count > 0, range_sum("amount", amount)).alias(name), sums
    )


def with_totals(
    rows: DataFrame, order: Sequence[ColumnOrName], *totals: RunningTotal
) -> DataFrame:
    """Add running totals ordered by ``order``, using a single sort for all of them."""
    summed = with_running_sums(
        rows, order, [spec for total in totals for spec in total.sums]
    )
    return summed.select(*rows.columns, *(total.column for total in totals))


@dataclass(frozen=True)
class _Cuts:
    """Sorted range partition boundaries: slice ``s`` covers ``(bounds[s - 1], bounds[s]]``."""

    schema: StructType
    as_json: str
    count: int

    @classmethod
    def sample(cls, keys: DataFrame, row_count: int, slices: int) -> "_Cuts":
        """Pick boundaries from a bounded sample. It affects partition balance, never the result."""
        sample_size = min(SAMPLES_PER_SLICE * slices, MAX_SAMPLES, row_count)
        sorted_keys = F.sort_array(F.collect_list(F.struct("*"))).alias("keys")
        step = F.ceil(F.size("keys") / slices)
        bounds = F.filter("keys", lambda _, index: (index > 0) & (index % step == 0))
        sample = keys.sample(sample_size / row_count, seed=0).agg(sorted_keys)
        return cls(
            keys.schema, *sample.select(F.to_json(bounds), F.size(bounds)).first()
        )

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Set each row's slice ID to the number of boundaries below its key, by binary search.

        One projection per step compiles to fast code. The final one-element ``explode`` keeps
        the optimizer from inlining each step into the next, which would double the plan each time.
        """
        search_key = F.struct(self.schema.names)
        search_df = rows.withColumns({"_cuts": self._array(), "_sought": search_key})
        for bit in reversed(range(self.count.bit_length())):
            step = f"if(get(_cuts, {_SLICE} + {2**bit - 1}) < _sought, {2**bit}, 0)"
            search_df = search_df.withColumn(_SLICE, F.expr(f"{_SLICE} + {step}"))
        return search_df.select(rows.columns).withColumn(
            _SLICE, F.explode_outer(F.array(_SLICE))
        )

    def piece(self, depth: int) -> Column:
        """Return an ID for the row's (slice, group) pair, if the group is at a slice boundary.

        The ID is ``2 s - 1`` at the lower boundary of slice ``s`` and ``2 s`` at the upper one, so
        IDs follow the sort order and ``id // 2`` is the boundary index. Other rows get -1.
        """
        slice_id = F.col(_SLICE)
        if depth == 0:
            return 2 * slice_id
        group = F.struct(self.schema.names[:depth])
        bounds = self._array(depth)
        at_lower = group == F.get(bounds, slice_id - 1)
        at_upper = group == F.get(bounds, slice_id)
        return (
            F.when(at_lower, 2 * slice_id - 1)
            .when(at_upper, 2 * slice_id)
            .otherwise(-1)
        )

    def group_of(self, piece: str, depth: int) -> Column:
        """Return a grouping key shared by all pieces of the same group."""
        return (
            F.get(self._array(depth), F.shiftright(piece, 1))
            if depth
            else F.col(piece) >= 0
        )

    def _array(self, keys: int | None = None) -> Column:
        """Return the boundaries as a constant array, optionally only the first ``keys`` fields."""
        return F.sort_array(
            F.from_json(F.lit(self.as_json), ArrayType(self.schema[:keys]))
        )


def _with_sort_key_columns(
    rows: DataFrame, keys: Sequence[ColumnOrName]
) -> tuple[DataFrame, list[str]]:
    """Project each sort key to its own column, and return the DataFrame and the key names."""
    names = []
    for key in keys:
        can_reuse_column = isinstance(key, str) and key not in names
        names.append(key if can_reuse_column else f"_key_{len(names)}")
    computed = {
        name: as_column(key) for name, key in zip(names, keys) if name is not key
    }
    return rows.withColumns(computed), names


def _sum_within_slices(
    rows: DataFrame, keys: Sequence[str], sums: Sequence[RunningSum]
) -> DataFrame:
    """Compute window sums per slice, coarsest grouping first so all share one shuffle and sort."""
    for depth in sorted({spec.group_keys for spec in sums}):
        window = Window.partitionBy(_SLICE, *keys[:depth]).orderBy(*keys[depth:])
        columns = {}
        for spec in sums:
            if spec.group_keys == depth:
                columns[spec.before], columns[spec.total] = _preceding_and_total_sums(
                    spec.amount, window
                )
        rows = rows.withColumns(columns)
    return rows


def _add_cross_slice_totals(
    summed: DataFrame, partial_totals: DataFrame, piece: str, sums: Sequence[RunningSum]
) -> DataFrame:
    """Correct the sums of groups that span multiple slices.

    Adds the group's total in preceding slices to ``before``, and in all other slices to ``total``.
    The broadcast table has at most ``2 * MAX_SLICES`` rows of numeric values.
    """
    totals = (
        partial_totals.repartition("_group")
        .groupBy("_group", piece)
        .agg(*(sum_or_zero(f"_totals.{spec.name}").alias(spec.name) for spec in sums))
    )
    group_window = Window.partitionBy("_group").orderBy(piece)
    offsets = {}
    for spec in sums:
        before, total = _preceding_and_total_sums(F.col(spec.name), group_window)
        offsets[spec.before], offsets[spec.total] = before, total - F.col(spec.name)
    offset_struct = F.struct(*(offset.alias(name) for name, offset in offsets.items()))
    corrections = totals.select(
        piece, F.when(F.col(piece) >= 0, offset_struct).alias("_add")
    )
    return (
        summed.join(F.broadcast(corrections), piece, "left")
        .withColumns(
            {name: F.expr(f"{name} + coalesce(_add.{name}, 0)") for name in offsets}
        )
        .drop(piece, "_add")
    )


def _preceding_and_total_sums(
    amount: Column, window: WindowSpec
) -> tuple[Column, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return or_zero(F.sum(amount).over(preceding_frame)), or_zero(
        F.sum(amount).over(full_frame)
    )
