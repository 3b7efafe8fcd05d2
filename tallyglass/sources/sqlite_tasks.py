"""Helpers for reading SQLite files in Spark tasks and during scan planning.

This module is serialized with the tasks, so it may import only the standard library and Arrow.
"""

import heapq
import json
import os
import pickle
import re
import sqlite3
import sys
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing
from typing import NamedTuple

import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

ROWS_PER_BATCH = 20_000

# Maximum number of rows counted per key range when partitioning a table.
PROBED_ROWS = 2000

# In-memory databases have no write-ahead log, so these header bytes must not enable WAL mode.
JOURNAL_MODE_BYTES = slice(18, 20)
ROLLBACK_JOURNAL = b"\x01\x01"

# Maps declared SQLite types to Spark types. The first match wins, and the default is string.
# Timestamps with a time zone remain strings to preserve their offset.
COLUMN_TYPES = {
    r"WITH TIME ZONE|TIMESTAMPTZ": "string",
    r"TIMESTAMP|DATETIME": "timestamp_ntz",
    r"\bDATE\b": "date",
    r"BOOL": "boolean",
    r"\b(TINY|SMALL|MEDIUM|BIG)?INT(EGER|\d)?\b": "bigint",
    r"REAL|FLOA|DOUB": "double",
    r"NUMERIC|DECIMAL": "decimal(38,18)",
    r"BLOB": "binary",
}
SIZED_DECIMAL = r"(?:NUMERIC|DECIMAL)\s*(\([\d\s,]+\))"

# These types are fetched natively. All others are fetched as text and cast by Spark.
NATIVE_TYPES = {"bigint": pa.int64(), "double": pa.float64(), "binary": pa.binary()}

TABLE_SCHEMA = pa.schema(dict.fromkeys(["path", "table_name", "columns"], pa.string()))
PIECE_SCHEMA = pa.schema(
    [*TABLE_SCHEMA, ("key_range", pa.binary()), ("row_count", pa.int64())]
)

USER_TABLES = "SELECT name FROM sqlite_master WHERE type = 'table' AND substr(name, 1, 7) <> 'sqlite_'"


class Condition(NamedTuple):
    """A SQLite predicate and the bind values for its ``?`` placeholders."""

    sql: str = "1"
    values: tuple = ()

    @classmethod
    def join(cls, operator: str, conditions: Sequence["Condition"]) -> "Condition":
        """Combine conditions with 'AND' or 'OR'."""
        sql = f" {operator} ".join(f"({condition.sql})" for condition in conditions)
        return cls(
            sql, tuple(value for condition in conditions for value in condition.values)
        )


def connect(file: dict) -> closing:
    """Open a database in memory from ``content`` if present, otherwise read-only from its URI."""
    if "content" not in file:
        return closing(sqlite3.connect(f"{file['path']}?mode=ro", uri=True))
    content = bytearray(file.pop("content"))
    content[JOURNAL_MODE_BYTES] = ROLLBACK_JOURNAL
    database = sqlite3.connect(":memory:")
    database.deserialize(content)
    return closing(database)


def get_declared_types(database: sqlite3.Connection, table: str) -> dict[str, str]:
    """Return each column's declared type, or an empty dict if the table does not exist."""
    query = "SELECT name, upper(type) FROM pragma_table_xinfo(?) WHERE hidden <> 1"
    return dict(database.execute(query, [table]))


def to_spark_type(declared_type: str) -> str:
    """Map a SQLite type from :func:`get_declared_types` to a Spark type."""
    if decimal_match := re.match(SIZED_DECIMAL, declared_type):
        return f"decimal{decimal_match[1]}"
    matches = (
        dtype
        for pattern, dtype in COLUMN_TYPES.items()
        if re.search(pattern, declared_type)
    )
    return next(matches, "string")


def build_fetch_schema(column_types: Mapping[str, str]) -> pa.Schema:
    """Build the Arrow schema used to fetch columns of the given Spark types."""
    return pa.schema(
        {c: NATIVE_TYPES.get(dtype, pa.string()) for c, dtype in column_types.items()}
    )


def fetch(
    database: sqlite3.Connection, table: str, schema: pa.Schema, where: Condition
) -> Batches:
    """Yield Arrow batches with the columns in ``schema`` for rows matching ``where``."""
    columns = ", ".join(
        (
            f"CAST({quote_identifier(field.name)} AS TEXT)"
            if field.type == pa.string()
            else quote_identifier(field.name)
        )
        for field in schema
    )
    query = f"SELECT {columns} FROM {quote_identifier(table)} WHERE {where.sql}"
    cursor = database.execute(query, where.values)
    while rows := cursor.fetchmany(ROWS_PER_BATCH):
        yield pa.record_batch(list(map(_array, zip(*rows), schema.types)), schema)


def split_key_ranges(
    database: sqlite3.Connection, table: str, count: int
) -> list[Condition]:
    """Return up to ``count`` disjoint rowid or primary key ranges that cover the whole table.

    To avoid a full scan, the range with the most rows is repeatedly bisected. Each half is narrowed
    to its actual minimum and maximum keys, so an outlier key uses up only one range.
    """
    index = _KeyIndex(database, table)
    min_key, max_key = (
        index.edge(Condition(), direction) for direction in ("ASC", "DESC")
    )
    # Prioritize by most rows, then lowest depth. The binary split path gives the key order.
    heap = (
        [(-index.rows_between(min_key, max_key), 0, "", min_key, max_key)]
        if min_key
        else []
    )
    while 0 < len(heap) < count and (halves := index.halve(*heap[0][3:])):
        _, depth, split_path, _, _ = heapq.heappop(heap)
        for branch, bounds in enumerate(halves):
            heapq.heappush(
                heap,
                (
                    -index.rows_between(*bounds),
                    depth + 1,
                    f"{split_path}{branch}",
                    *bounds,
                ),
            )
    split_points = [
        low for _, _, _, low, _ in sorted(heap, key=lambda entry: entry[2])[1:]
    ]
    lower_bounds = [
        Condition(),
        *(index.compare(">=", point) for point in split_points),
    ]
    upper_bounds = [*(index.compare("<", point) for point in split_points), Condition()]
    return [Condition.join("AND", bounds) for bounds in zip(lower_bounds, upper_bounds)]


def list_tables(files: Batches) -> Batches:
    """List each file's tables and their declared columns without reading any rows."""
    for file in iter_rows(files):
        with connect(file) as database:
            yield pa.RecordBatch.from_pylist(
                _describe_tables(database, file), TABLE_SCHEMA
            )


def list_pieces(rows_per_piece: int, files: Batches) -> Batches:
    """Partition each file's tables by key range. A table's first partition holds its row count."""
    for file in iter_rows(files):
        with connect(file) as database:
            for table in _describe_tables(database, file):
                name = table["table_name"]
                (row_count,) = database.execute(
                    f"SELECT count(*) FROM {quote_identifier(name)}"
                ).fetchone()
                ranges = split_key_ranges(
                    database, name, -(-row_count // rows_per_piece)
                )
                partitions = [
                    table | {"key_range": pickle.dumps(tuple(key_range))}
                    for key_range in ranges
                ]
                partitions[0]["row_count"] = row_count
                yield pa.RecordBatch.from_pylist(partitions, PIECE_SCHEMA)


def read_pieces(schema: pa.Schema, pieces: Batches) -> Batches:
    """Read the given partitions. One without a ``key_range`` covers the whole table in its file."""
    for partition in iter_rows(pieces):
        key_range = (
            pickle.loads(partition["key_range"]) if "key_range" in partition else ()
        )
        with connect(partition) as database:
            yield from fetch(
                database, partition["table_name"], schema, Condition(*key_range)
            )


def quote_identifier(name: str) -> str:
    """Quote an identifier with backticks, as SQLite may parse double quotes as a string literal."""
    return "`" + name.replace("`", "``") + "`"


def iter_rows(batches: Batches) -> Iterator[dict]:
    """Yield each row as a dict. Intended for small batches."""
    for batch in batches:
        yield from batch.to_pylist()


class _KeyIndex:
    """Index lookups on a table's rowid, or on its primary key for WITHOUT ROWID tables."""

    def __init__(self, database: sqlite3.Connection, table: str):
        self._execute = database.execute
        self._table = quote_identifier(table)
        (without_rowid,) = self._execute(
            "SELECT wr FROM pragma_table_list(?)", [table]
        ).fetchone()
        pk_query = "SELECT name FROM pragma_table_info(?) WHERE pk ORDER BY pk"
        pk_columns = self._execute(pk_query, [table]).fetchall()
        column_names = {name.lower() for name in get_declared_types(database, table)}
        aliases = [
            name for name in ("_rowid_", "rowid", "oid") if name not in column_names
        ]
        self._columns = (
            [quote_identifier(name) for (name,) in pk_columns]
            if without_rowid
            else aliases[:1]
        )

    def compare(self, operator: str, prefix: tuple) -> Condition:
        columns = ", ".join(self._columns[: len(prefix)])
        placeholders = ", ".join("?" * len(prefix))
        return Condition(f"({columns}) {operator} ({placeholders})", prefix)

    def edge(self, where: Condition, direction: str) -> tuple | None:
        order_by = ", ".join(f"{column} {direction}" for column in self._columns)
        query = (
            f"SELECT {', '.join(self._columns)} FROM {self._table} WHERE {where.sql}"
        )
        return self._execute(
            f"{query} ORDER BY {order_by} LIMIT 1", where.values
        ).fetchone()

    def rows_between(self, low: tuple, high: tuple, at_most: int = PROBED_ROWS) -> int:
        sql, values = Condition.join(
            "AND", [self.compare(">=", low), self.compare("<=", high)]
        )
        subquery = f"SELECT 1 FROM {self._table} WHERE {sql} LIMIT {at_most}"
        return self._execute(f"SELECT count(*) FROM ({subquery})", values).fetchone()[0]

    def halve(self, low: tuple, high: tuple) -> list[tuple[tuple, tuple]] | None:
        """Return the bounds of two non-empty halves, or None if the range cannot be split.

        With a non-default collation, one half may contain only the ``low`` key.
        """
        for prefix in (_key_midpoint(low, high), low):
            left_max = self.edge(self.compare("<=", prefix), "DESC")
            right_min = self.edge(self.compare(">", prefix), "ASC")
            halves = [(low, left_max), (right_min, high)]
            if (
                left_max
                and right_min
                and all(self.rows_between(*bounds, at_most=1) for bounds in halves)
            ):
                return halves
        return None


def _key_midpoint(low: tuple, high: tuple) -> tuple:
    """Return the keys' common prefix followed by the midpoint of the first differing column."""
    diff_index = next((i for i, (a, b) in enumerate(zip(low, high)) if a != b), 0)
    midpoint = low[diff_index]
    a = low[diff_index]
    b = high[diff_index]
    if type(a) is type(b) is int:
        midpoint = (a + b) // 2
    elif {type(a), type(b)} <= {int, float}:
        midpoint = a / 2 + b / 2
    elif type(a) is type(b) and a < b:
        prefix_len = len(os.path.commonprefix([a, b]))
        mid_ordinal = (
            ord(a[prefix_len : prefix_len + 1] or "\0")
            + ord(b[prefix_len : prefix_len + 1])
        ) // 2
        if isinstance(a, bytes):
            midpoint = a[:prefix_len] + bytes([mid_ordinal, 255])
        else:
            midpoint = (
                (a[:prefix_len] + chr(mid_ordinal) + chr(sys.maxunicode))
                .encode(errors="ignore")
                .decode()
            )
    return *low[:diff_index], midpoint


def _describe_tables(database: sqlite3.Connection, file: dict) -> list[dict]:
    tables = [table for (table,) in database.execute(USER_TABLES)]
    rows = (
        (file["path"], table, json.dumps(get_declared_types(database, table)))
        for table in tables
    )
    return [dict(zip(TABLE_SCHEMA.names, row)) for row in rows]


def _array(values: Sequence, arrow_type: pa.DataType) -> pa.Array:
    """Build an Arrow array with a safe cast, since SQLite columns can hold values of any type."""
    return pa.array(values).cast(arrow_type)
