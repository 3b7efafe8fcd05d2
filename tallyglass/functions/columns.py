"""Helpers for referencing, casting and reshaping columns."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def named(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array literal of any length, sent in one call and parsed once during planning."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def parse_or_fail(name: str, data_type: DataType) -> Column:
    """Cast a string column, failing the job on invalid values. Empty strings are parsed as null."""
    text = named(name)
    if data_type == StringType():
        return text
    error_msg = F.concat(
        F.lit(f"Column {name} needs a {data_type.simpleString()}, not: "), text
    )
    converted = F.coalesce(text.try_cast(data_type), F.raise_error(error_msg))
    return F.when(text != "", converted).alias(name)


def to_bigint_or_fail(name: str) -> Column:
    """Cast an integer-valued column to bigint, failing the job on overflow."""
    error_msg = F.concat(F.lit(f"Column {name} outgrew bigint: "), named(name))
    converted = F.coalesce(named(name).try_cast("bigint"), F.raise_error(error_msg))
    return F.when(named(name).isNotNull(), converted)


def unpivot_columns(
    columns: Mapping[object, ColumnOrName], label_col: str, value_col: str
) -> Column:
    """Generate one row per column, with its key in ``label_col`` and its value in ``value_col``.

    This is ``unpivot`` for expressions, usable alongside other columns in a ``select``.
    """
    structs = (
        F.struct(F.lit(key).alias(label_col), as_column(column).alias(value_col))
        for key, column in columns.items()
    )
    return F.inline(F.array(*structs))
