"""Tests for querying SQLite files in place."""

import json
import sqlite3
from contextlib import closing
from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from tallyglass.session import clone_session
from tallyglass.sources import sqlite
from tallyglass.sources.scans import get_scan_requirements
from tallyglass.sources.sqlite_source import Selection, SqliteSource
from tallyglass.sources.sqlite_tasks import split_key_ranges
from tallyglass.sources.tables import stage
from tests.comparison import assert_rows, get_physical_plan
from tests.sources.test_sqlite import database

SCRIPT = """
    CREATE TABLE t (id INT PRIMARY KEY, name TEXT COLLATE NOCASE, code, ratio REAL, at DATETIME,
        day DATE, price NUMERIC(5, 2)) WITHOUT ROWID;
    INSERT INTO t VALUES
        (1, 'ann', '007', 0.5, '2023-06-30 23:59:59.999999', '2023-06-30', 1.25),
        (2, 'Ann', 7, -1e999, '2023-07-01T00:00:00', '2023-07-01', 2),
        (3, 'it''s', '10', 2, '2023-07-01 00:00:01+03', '2023-07-02', NULL),
        (4, x'616e6e', NULL, NULL, NULL, NULL, 3),
        (5, '😀', 9, 0, '2023-03-12 02:30:00', '2023-03-12', 4),
        (6, '\N{FULLWIDTH TILDE}', '', 1, '2024-01-01 00:00:00', '2024-01-01', 5);
    CREATE TABLE loose (id INT, at DATETIME);
    INSERT INTO loose VALUES (1, '2023-7-2'), (2, ' 2023-08-01'), (3, ''), (4, '2023-1-1');
    CREATE TABLE broken (id INT, n INT);
    INSERT INTO broken VALUES (1, 5), (2, 'not a number');"""

PUSHDOWN_FILTERS = [
    "id IN (1, 5) OR ratio >= 2",
    "id <> 3 AND id NOT IN (1, 6) AND ratio < 0.5",
    "ratio < double('NaN')",
    "name = 'ann'",
    "name <> 'ann'",
    r"name = 'it\'s'",
    "name > '\N{FULLWIDTH TILDE}'",
    "name LIKE 'a%' OR name LIKE '%t%'",
    "code = '7'",
    "code < '8'",
    "code IS NULL",
    "at >= DATE '2023-07-01'",
    "at = TIMESTAMP_NTZ '2023-03-12 02:30:00'",
    "day BETWEEN DATE '2023-07-01' AND DATE '2023-07-02'",
]
NON_PUSHDOWN_FILTERS = ["price > 2", "id % 2 = 0 OR id = 1", "day < '2023-07-01'"]


@pytest.fixture(scope="module")
def file(tmp_path_factory):
    return database(
        tmp_path_factory.mktemp("database") / "with space #1.sqlite", SCRIPT
    )


@pytest.fixture(scope="module")
def ingested(spark, file):
    """Return a session with the tables `t` and `loose` fully loaded as temp views."""
    session = clone_session(spark)
    tables = sqlite.read_catalog(session, file)
    for name in ("t", "loose"):
        stage(tables[name].read()).createTempView(name)
    return session


def get_fetched_and_expected_ids(session, file, table, condition):
    sql = f"SELECT id FROM {table} WHERE {condition}"
    requirements = get_scan_requirements(
        session, {table: session.table(table).schema}, sql, {}
    )[table]
    selection = Selection(
        table,
        pa.schema({"id": pa.int64()}),
        json.loads(json.dumps(requirements.filter)),
    )
    id_batches = (
        batch["id"].to_pylist()
        for batch in selection.read({"path": Path(file).as_uri()})
    )
    return set().union(*id_batches), {row.id for row in session.sql(sql).collect()}


@pytest.mark.parametrize("condition", PUSHDOWN_FILTERS + NON_PUSHDOWN_FILTERS)
def test_pushes_down_filters_only_when_semantics_match_spark(ingested, file, condition):
    fetched, expected = get_fetched_and_expected_ids(ingested, file, "t", condition)
    assert expected and (
        fetched == expected if condition in PUSHDOWN_FILTERS else fetched > expected
    )


@pytest.mark.parametrize(
    "condition", ["at > '2023-07-01'", "at < '2023-07-01'", "at IS NULL"]
)
def test_pushdown_keeps_matching_rows_with_nonstandard_timestamps(
    ingested, file, condition
):
    fetched, expected = get_fetched_and_expected_ids(ingested, file, "loose", condition)
    assert expected and fetched >= expected


def test_skips_string_range_pushdown_for_utf16_database(ingested, tmp_path):
    utf16_db = database(tmp_path / "a", f"PRAGMA encoding = 'UTF-16be'; {SCRIPT}")
    fetched, expected = get_fetched_and_expected_ids(
        ingested, utf16_db, "t", "name > '\N{FULLWIDTH TILDE}'"
    )
    assert fetched > expected == {5}


@pytest.mark.parametrize(
    "sql",
    [
        "SELECT a.name, b.code FROM t a JOIN t b ON a.id + 1 = b.id WHERE a.id = 1 AND b.price = 2",
        "SELECT id FROM (SELECT * FROM t) WHERE id > (SELECT max(ratio) FROM t WHERE id < 4);",
        "SELECT count(*) FROM loose WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.ratio = loose.id)",
        "WITH n AS (SELECT count(*) AS rows FROM t) SELECT * FROM n -- no column is needed",
    ],
)
def test_self_joins_and_subqueries_match_ingested_results(spark, ingested, file, sql):
    assert_rows(sqlite.query_database(spark, file, sql), ingested.sql(sql).collect())


def test_query_applies_filter_pushdown_and_column_pruning(spark, file):
    original_bytes = Path(file).read_bytes()
    filtered_df = sqlite.query_database(
        spark, file, "SELECT n FROM broken WHERE id = :id", {"id": 1}
    )
    assert_rows(filtered_df, [(5,)])
    projected_df = sqlite.query_database(spark, file, "SELECT id FROM broken")
    assert "BatchScan sqlite[id#" in get_physical_plan(projected_df)
    assert (projected_df.filter("id = 1").count(), projected_df.count()) == (1, 2)
    assert Path(file).read_bytes() == original_bytes and not spark.catalog.tableExists(
        "broken"
    )


def test_runs_parameterized_query_on_hadoop_filesystem(spark, file):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.live.link./data", Path(file).parent.as_uri())
    sql = "SELECT n FROM t JOIN broken USING (id) WHERE name <> :name AND day < :day AND id < 2"
    parameters = {"name": "' OR 1 --", "day": date(2023, 7, 1)}
    assert_rows(
        sqlite.query_database(spark, "viewfs://live/data/*", sql, parameters), [(5,)]
    )


def test_rejects_ddl_statement(spark, file):
    with pytest.raises(ParseException):
        sqlite.query_database(spark, file, "DROP TABLE t")


def test_data_source_partitions_table_without_rowid(spark, file):
    session = clone_session(spark)
    session.dataSource.register(SqliteSource)
    df = session.read.load(file, "sqlite", table="t", pieces=3)
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (len(partition_sizes), sum(partition_sizes), df.dtypes[0]) == (
        3,
        6,
        ("id", "bigint"),
    )


def get_key_range_sizes(layout, keys, num_ranges):
    with closing(sqlite3.connect(":memory:")) as connection:
        connection.execute(f"CREATE TABLE t {layout}")
        connection.executemany("INSERT OR IGNORE INTO t VALUES (?, ?)", keys)
        ranges = split_key_ranges(connection, "t", num_ranges)
        partitions = [
            [*connection.execute(f"SELECT * FROM t WHERE {predicate}", params)]
            for predicate, params in ranges
        ]
        all_rows = connection.execute("SELECT * FROM t")
        assert sorted(repr(row) for rows in partitions for row in rows) == sorted(
            map(repr, all_rows)
        )
    return list(map(len, partitions))


KEY = (
    st.integers(-(2**63), 2**63 - 1)
    | st.floats(allow_nan=False)
    | st.text()
    | st.binary()
)


@pytest.mark.parametrize(
    "layout",
    [
        "(a, _rowid_)",
        "(a, b, PRIMARY KEY (b DESC, a)) WITHOUT ROWID",
        "(a TEXT COLLATE NOCASE PRIMARY KEY, b) WITHOUT ROWID",
    ],
)
@settings(deadline=None)
@given(st.lists(st.tuples(KEY | st.text("aAbZ_"), KEY), max_size=30), st.integers(1, 8))
def test_key_ranges_cover_each_row_exactly_once(layout, keys, num_ranges):
    sizes = get_key_range_sizes(layout, keys, num_ranges)
    assert len(sizes) == max(min(num_ranges, sum(sizes)), 1)


@pytest.mark.parametrize(
    "keys",
    [
        [(n, 0) for n in [-(2**63), *range(30_000), 2**62]],
        [(min(n, 5), n) for n in range(30_000)],
        [(f"{n * 7919 % 2**24:06X}", 0) for n in range(30_000)],
    ],
    ids=["stray keys", "hot first column", "text"],
)
def test_key_ranges_are_balanced(keys):
    assert (
        max(get_key_range_sizes("(a, b, PRIMARY KEY (a, b)) WITHOUT ROWID", keys, 32))
        < 30_000 / 8
    )
