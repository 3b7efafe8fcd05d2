"""Numeric parsing and null-safe arithmetic."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column

# Digits with an optional sign, fractional part and surrounding spaces. Thousands separators and
# exponents are rejected because their meaning varies between data sources.
NUMBER_PATTERN = r"\A *[+-]?[0-9]+(\.[0-9]+)? *\z"


def parse_number(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null unless it is a plain decimal number."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def parse_count(text: ColumnOrName) -> Column:
    """Parse a string as a bigint, truncating toward zero; null on invalid input or overflow."""
    text = as_column(text)
    return F.when(
        text.rlike(NUMBER_PATTERN), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def is_invalid_number(text: ColumnOrName) -> Column:
    """Return whether a string is non-numeric. Null and blank strings do not count as invalid."""
    text = as_column(text)
    return text.isNotNull() & (F.trim(text) != "") & ~text.rlike(NUMBER_PATTERN)


def is_finite(value: ColumnOrName) -> Column:
    """Return whether a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(value) < float("inf")


def percent_of(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return ``100 * part / total`` as a double, or null if ``total`` is zero."""
    return F.try_divide(as_column(part).cast("double") * 100, total)


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum a column, returning zero for a group with no non-null values."""
    return or_zero(F.sum(value))


def row_sum(values: Iterable[ColumnOrName]) -> Column:
    """Sum columns row-wise, treating nulls as zero."""
    return reduce(operator.add, map(or_zero, values))


def as_flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return F.when(condition, 1).otherwise(0)


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to the range ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
