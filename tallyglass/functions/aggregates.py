"""Aggregates that return null when undefined, rather than an error or floating-point noise."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column
from tallyglass.functions.numbers import clamp


def varies(value: ColumnOrName) -> Column:
    """Return whether a group has at least two distinct non-null values.

    Variance is unreliable here: merging partial aggregates can leave it slightly above zero.
    """
    return F.coalesce(F.min(value) < F.max(value), F.lit(False))


def pair_count(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Count the rows where both values are non-null."""
    return F.count_if(as_column(x).isNotNull() & as_column(y).isNotNull())


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return Pearson's r over rows where both values are non-null; null if either is constant."""
    x, y = as_column(x), as_column(y)
    paired_x = F.when(y.isNotNull(), x)
    paired_y = F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(paired_x) * F.stddev_pop(paired_y))
    return F.when(varies(paired_x) & varies(paired_y), clamp(r, -1.0, 1.0))
