"""A Spark data source for SQLite tables with column pruning and predicate pushdown.

    spark.dataSource.register(SqliteSource)
    spark.read.format("sqlite").option("table", "flights").load("/mnt/exports/*.sqlite")

The files must be mounted at the same path on the driver and all executors. Columns other than
integers, doubles and blobs are returned as the text SQLite stores. The reader's schema selects the
columns, the ``filter`` option is a JSON filter tree (see ``scans``), and ``pieces`` is the target
minimum number of partitions. ``sqlite.query_database`` derives all of these from a query.

Pushdown is best effort. SQLite drops a row only where its comparison semantics are known to match
Spark's, so Spark must reapply the filter to the returned rows.

The reader does not implement ``pushFilters`` because Spark 4.1 reuses the filters from a Python
source's last scan for all its scans, so a self-join or a second query would silently lose rows.

This module is serialized with the tasks, so it may import only ``sqlite_tasks`` from this library.
"""

import glob
import json
import math
import re
import sqlite3
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from tallyglass.sources.sqlite_tasks import (
    Batches,
    Condition,
    connect,
    get_declared_types,
    fetch,
    build_fetch_schema,
    split_key_ranges,
    quote_identifier,
    iter_rows,
    to_spark_type,
)

FILE_BYTES_PER_PIECE = 64 * 2**20

# SQLite limits bind parameters per statement, so longer IN lists are evaluated by Spark.
MAX_LISTED_VALUES = 1000

COMPARISONS = {
    "EqualTo": "=",
    "EqualNullSafe": "=",
    "GreaterThan": ">",
    "GreaterThanOrEqual": ">=",
    "LessThan": "<",
    "LessThanOrEqual": "<=",
    "In": "IN",
}
NEGATIONS = {"EqualTo": "<>", "In": "NOT IN"}

# Dates and timestamps with these prefix formats sort lexicographically, so SQLite can compare them.
ISO_LAYOUTS = {"date": "0000-00-00", "timestamp_ntz": "0000-00-00 00:00:00"}


@dataclass(frozen=True)
class Selection:
    """A table scan with a column projection and a best-effort filter."""

    table: str
    schema: pa.Schema
    filter: Sequence = ()

    def read(self, file: dict, key_range: Condition = Condition()) -> Batches:
        """Read from one file, optionally restricted to a key range."""
        with connect(file) as database:
            predicate = _FilterTranslator(database, self.table).condition(*self.filter)
            where = Condition.join("AND", [key_range, predicate])
            yield from fetch(database, self.table, self.schema, where)

    def read_delivered(self, files: Batches) -> Batches:
        """Read from files that Spark passed to the task as binary content."""
        for file in iter_rows(files):
            yield from self.read(file)


class SqliteSource(DataSource):
    """Reads one table, unioned across all matching files that contain it."""

    @classmethod
    def name(cls) -> str:
        return "sqlite"

    def schema(self) -> StructType:
        for path in self._files():
            with connect({"path": path.as_uri()}) as database:
                if declared_types := get_declared_types(
                    database, self.options["table"]
                ):
                    types = {
                        name: to_spark_type(dtype)
                        for name, dtype in declared_types.items()
                    }
                    return from_arrow_schema(build_fetch_schema(types))
        raise LookupError(f"No file has the table {self.options['table']}")

    def reader(self, schema: StructType) -> DataSourceReader:
        filter_tree = json.loads(self.options.get("filter", "[]"))
        selection = Selection(
            self.options["table"], to_arrow_schema(schema), filter_tree
        )
        return _Reader(selection, self._files(), int(self.options.get("pieces", 1)))

    def _files(self) -> list[Path]:
        patterns = json.loads(self.options.get("paths", "[]")) or [self.options["path"]]
        matches = (file for pattern in patterns for file in glob.glob(pattern))
        if files := sorted({Path(file).absolute() for file in matches}):
            return files
        raise FileNotFoundError(f"No SQLite files in {patterns}")


@dataclass(frozen=True)
class _Reader(DataSourceReader):
    selection: Selection
    files: Sequence[Path]
    least_pieces: int

    def partitions(self) -> list[InputPartition]:
        splits, table = [], self.selection.table
        for path in self.files:
            splits_by_size = path.stat().st_size / FILE_BYTES_PER_PIECE
            num_splits = math.ceil(
                max(splits_by_size, self.least_pieces / len(self.files))
            )
            with connect(file := {"path": path.as_uri()}) as database:
                if get_declared_types(database, table):
                    splits += [
                        (file, key_range)
                        for key_range in split_key_ranges(database, table, num_splits)
                    ]
        return list(map(InputPartition, splits))

    def read(self, partition: InputPartition) -> Batches:
        return self.selection.read(*partition.value)


class _FilterTranslator:
    """Translates a filter tree into a SQLite predicate that matches a superset of its rows."""

    def __init__(self, database: sqlite3.Connection, table: str):
        self._declared = get_declared_types(database, table)
        self._sorts_as_spark = database.execute("PRAGMA encoding").fetchone() == (
            "UTF-8",
        )

    def condition(self, kind: str = "", *operands) -> Condition:
        if kind in ("And", "Or") and operands:
            return Condition.join(
                kind, [self.condition(*operand) for operand in operands]
            )
        if kind == "Not" and operands[0][0] in NEGATIONS:
            return self._compare(NEGATIONS[operands[0][0]], *operands[0][1:])
        if kind in COMPARISONS:
            return self._compare(COMPARISONS[kind], *operands)
        if kind == "IsNotNull":
            return Condition(f"{quote_identifier(*operands)} IS NOT NULL")
        if kind == "IsNull":
            is_text = to_spark_type(self._declared[operands[0]]) == "string"
            null_check = "{} IS NULL" if is_text else "coalesce(length({}), 0) = 0"
            return Condition(null_check.format(quote_identifier(*operands)))
        if kind in ("StringStartsWith", "StringContains", "StringEndsWith"):
            position_check = "= 1" if kind == "StringStartsWith" else "> 0"
            return Condition(
                f"instr(CAST({quote_identifier(operands[0])} AS TEXT), ?) {position_check}",
                operands[1:],
            )
        return Condition()

    def _compare(self, operator: str, name: str, *values) -> Condition:
        declared_type = self._declared[name]
        column = quote_identifier(name)
        dtype = to_spark_type(declared_type)
        placeholders = ", ".join("?" * len(values))
        has_nan = any(
            isinstance(value, float) and math.isnan(value) for value in values
        )
        if has_nan or None in values or len(values) > MAX_LISTED_VALUES:
            return Condition()
        if dtype in ("bigint", "double"):
            return Condition(f"{column} {operator} ({placeholders})", values)
        if dtype == "string" and (
            self._sorts_as_spark or operator in ("=", "<>", "IN", "NOT IN")
        ):
            comparison = f"COLLATE BINARY {operator} ({placeholders})"
            text_predicate = Condition(f"CAST({column} AS TEXT) {comparison}", values)
            # Omit the cast so SQLite can use an index. Only blobs, which sort last, are not text.
            if (
                re.search("CHAR|CLOB|TEXT", declared_type)
                and "INT" not in declared_type
            ):
                index_predicate = Condition(
                    f"{column} {comparison} OR {column} >= x''", values
                )
                return Condition.join("AND", [index_predicate, text_predicate])
            return text_predicate
        if dtype in ISO_LAYOUTS and operator not in NEGATIONS.values():
            return _compare_times(operator, column, ISO_LAYOUTS[dtype], values)
        return Condition()


def _compare_times(
    operator: str, column: str, layout: str, values: Sequence[str]
) -> Condition:
    """Build a date or timestamp predicate. Values stored in other formats always match.

    Bounds are inclusive because values are truncated to whole seconds or days.
    """
    if not all(re.match(r"(?!0000)\d{4}-", value) for value in values):
        return Condition()
    bounds = tuple(
        datetime.fromisoformat(value).isoformat(" ")[: len(layout)] for value in values
    )
    prefix = f"replace(substr({column}, 1, {len(layout)}), 'T', ' ')"
    inclusive_op = {"<": "<=", ">": ">="}.get(operator, operator)
    placeholders = ", ".join("?" * len(bounds))
    pattern = layout.replace("0", "[0-9]")
    return Condition(
        f"{prefix} {inclusive_op} ({placeholders}) OR {prefix} NOT GLOB '{pattern}'",
        bounds,
    )
