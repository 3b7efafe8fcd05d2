"""Data profiling: columns, types, null counts, distinct counts and value distributions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import named, unpivot_columns


def profile_columns(df: DataFrame, *, count_distinct: bool = False) -> DataFrame:
    """Profile all columns in a single pass. NaN counts as null; empty strings do not.

    Returns one row per column with ``column_name``, ``column_position`` (1-based), ``data_type``,
    ``row_count`` and ``null_count``. The exact ``distinct_count`` is opt-in because it requires a
    shuffle.
    """

    def build_profile(position: int, name: str, data_type: str) -> Column:
        value = named(name)
        if data_type in ("float", "double"):
            value = F.when(~F.isnan(value), value)
        fields = [
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            (F.count("*") - F.count(value)).alias("null_count"),
        ]
        if count_distinct:
            fields.append(F.count_distinct(value).alias("distinct_count"))
        return F.struct(*fields)

    profiles = (
        build_profile(pos, *column) for pos, column in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.inline(F.array(*profiles)))


def profile_tables(
    tables: Mapping[str, DataFrame], *, count_distinct: bool = False
) -> DataFrame:
    """Union the :func:`profile_columns` results of several tables, with ``table_name`` first."""
    profiles = (
        profile_columns(df, count_distinct=count_distinct).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, df in tables.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def value_histograms(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Return the ``count`` of each distinct ``value``, including null, per column ``label``."""
    return (
        df.select(unpivot_columns(columns, "label", "value"))
        .groupBy("label", "value")
        .count()
    )
