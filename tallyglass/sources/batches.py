"""Split tables into batches by arrival time, and read and write batch-partitioned tables."""

import operator
from collections.abc import Iterator
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.sources.files import Folder
from tallyglass.sources.tables import inline_table, write_table


class Batch(NamedTuple):
    """The name and content version of a unit of input, such as a quarter or a stream."""

    name: str
    version: str


def iter_quarterly_batches(
    rows: DataFrame, arrival_col: str, added: DataFrame | None = None
) -> Iterator[tuple[Batch, DataFrame]]:
    """Yield each calendar quarter's batch (e.g. '2023Q1') and its rows, oldest first.

    The batch version combines the row count and a checksum, so it changes whenever the data does.
    Rows are selected with a range filter on ``arrival_col`` to allow Parquet predicate pushdown.
    If given, ``added`` must contain all new rows, and only their quarters are read and yielded.
    """
    arrival_time = F.col(arrival_col)
    quarter_start = F.trunc(arrival_time, "quarter")

    def is_in_quarter(start: date | None) -> Column:
        if start is None:
            raise ValueError(f"Rows without {arrival_col} belong to no batch")
        end = date(start.year + start.month // 10, (start.month + 3) % 12, 1)
        return (arrival_time >= start_of_day_literal(start)) & (
            arrival_time < start_of_day_literal(end)
        )

    if added is not None:
        quarter_filters = (
            is_in_quarter(start)
            for (start,) in added.select(quarter_start).distinct().collect()
        )
        rows = rows.filter(reduce(operator.or_, quarter_filters, F.lit(False)))
    row_hash = F.xxhash64(*rows.columns, *map(F.isnull, rows.columns)).cast(
        "decimal(19,0)"
    )
    quarter_stats = (
        rows.groupBy(quarter_start).agg(F.count("*"), F.sum(row_hash)).collect()
    )
    quarter_dfs = {
        start: rows.filter(is_in_quarter(start)) for start, _, _ in quarter_stats
    }
    for start, count, checksum in sorted(quarter_stats):
        name = f"{start.year}Q{(start.month + 2) // 3}"
        yield Batch(name, f"{count} rows, {checksum}"), quarter_dfs[start]


def write_batch(rows: DataFrame, path: str, batch: str) -> None:
    """Write a batch to its own partition under ``path``. A retry overwrites that partition."""
    write_table(rows, path, f"batch={batch}")


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches written by :func:`write_batch`, or an empty DataFrame if there are none."""
    if not Folder(spark, path).names():
        return inline_table(spark, [], schema)
    return spark.read.schema(schema).parquet(path).drop("batch")
