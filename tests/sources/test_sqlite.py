"""Tests for SQLite ingestion."""

import sqlite3
from contextlib import closing
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from tallyglass.sources import sqlite
from tests.comparison import assert_rows


def database(path, script: str) -> str:
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_maps_declared_column_types_to_spark_types(spark, tmp_path):
    db_path = database(
        tmp_path / "with space #1.sqlite",
        """
        CREATE TABLE "order" (
            id INTEGER PRIMARY KEY AUTOINCREMENT, "a.code" character(3), price NUMERIC(10, 2),
            ratio REAL, at DATETIME, zoned timestamp with time zone, day DATE, done BOOLEAN,
            place point, raw BLOB, untyped);
        INSERT INTO "order" VALUES (1, '007', 1.5, 0.1, '2023-03-12 02:30:00.000001',
            '2023-01-01 00:12:00+03', '2023-01-02', 1, '(1,2)', x'00ff', 5);
        INSERT INTO "order" (id) VALUES (2);""",
    )
    tables = sqlite.read_catalog(spark, [db_path])
    assert list(tables) == ["order"]
    timestamp = datetime(2023, 3, 12, 2, 30, 0, 1)
    values = (
        1,
        "007",
        Decimal("1.50"),
        0.1,
        timestamp,
        "2023-01-01 00:12:00+03",
        date(2023, 1, 2),
        True,
    )
    assert_rows(
        tables["order"].read(), [(*values, "(1,2)", b"\0\xff", "5"), (2, *[None] * 10)]
    )


def test_reads_each_row_once_across_partitions_and_files(spark, tmp_path):
    keys = [-(2**63), -5, 0, 1, 2, 10**15, 10**15 + 1, 2**63 - 1]
    values = ", ".join(f"({key})" for key in keys)
    script = (
        f"CREATE TABLE t (k INTEGER PRIMARY KEY) {{}}; INSERT INTO t VALUES {values};"
    )
    database(
        tmp_path / "a.sqlite", script.format("") + "CREATE TABLE nothing_yet (x TEXT);"
    )
    database(tmp_path / "b.sqlite", script.format("WITHOUT ROWID"))
    tables = sqlite.read_catalog(spark, f"{tmp_path}/*.sqlite", rows_per_task=2)
    assert (tables["t"].row_count, tables["t"].piece_count) == (16, 8)
    assert_rows(tables["t"].read(), [(key,) for key in keys * 2])
    assert_rows(tables["nothing_yet"].read(), [])


@pytest.mark.parametrize("value", ["1.5", "'many'"])
def test_read_fails_on_type_mismatch(spark, tmp_path, value):
    db_path = database(
        tmp_path / "a", f"CREATE TABLE t (n INT); INSERT INTO t VALUES (1), ({value});"
    )
    with pytest.raises(PythonException):
        sqlite.read_catalog(spark, [db_path])["t"].read().collect()


def test_ingest_is_idempotent(spark, tmp_path):
    script = "CREATE TABLE t (n INT); INSERT INTO t VALUES (1), (1), (NULL);"
    db_path = database(tmp_path / "a", script)
    sqlite.ingest_database(spark, [db_path], str(tmp_path / "out"))
    (tmp_path / "out/t.parquet/left-by-a-stopped-run.parquet").write_bytes(b"")
    tables = sqlite.ingest_database(spark, [db_path], str(tmp_path / "out"))
    assert_rows(tables["t"], [(1,), (1,), (None,)])


def test_ingest_fails_on_row_count_mismatch(spark, tmp_path, monkeypatch):
    db_path = database(
        tmp_path / "a", "CREATE TABLE t (n INT); INSERT INTO t VALUES (1);"
    )
    mismatched_catalog = {
        "t": replace(sqlite.read_catalog(spark, [db_path])["t"], row_count=2)
    }
    monkeypatch.setattr(sqlite, "read_catalog", lambda *_: mismatched_catalog)
    with pytest.raises(sqlite.IncompleteIngest, match="loaded 1 of 2"):
        sqlite.ingest_database(spark, [db_path], str(tmp_path / "out"))


@pytest.mark.parametrize("scheme", ["viewfs://{store}", ""])
def test_distributes_files_from_hadoop_filesystem_to_tasks(spark, tmp_path, scheme):
    script = "CREATE TABLE t (n INT); INSERT INTO t VALUES (1), (2), (NULL);"
    database(tmp_path / "a #1.sqlite", script + "CREATE TABLE other (x TEXT);")
    database(tmp_path / "b.sqlite", "PRAGMA journal_mode = WAL;" + script)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    mount_table = f"store{len(scheme)}"
    hadoop_conf.set(
        f"fs.viewfs.mounttable.{mount_table}.link./exports", tmp_path.as_uri()
    )
    spark.conf.set("fs.defaultFS", "file:///" if scheme else f"viewfs://{mount_table}")
    try:
        tables = sqlite.read_catalog(
            spark, f"{scheme.format(store=mount_table)}/exports/*.sqlite", 2
        )
        assert (tables["t"].row_count, tables["other"].row_count) == (6, 0)
        assert_rows(tables["t"].read(), [(1,), (2,), (None,)] * 2)
        assert tables["other"].read().isEmpty()
    finally:
        spark.conf.unset("fs.defaultFS")


def test_rejects_unsafe_table_names_schema_conflicts_and_missing_files(spark, tmp_path):
    path_traversal_db = database(tmp_path / "a", 'CREATE TABLE "../t" (n INT);')
    conflicting_db = database(tmp_path / "b", 'CREATE TABLE "../t" (n TEXT);')
    with pytest.raises(ValueError, match="not safe"):
        sqlite.ingest_database(spark, [path_traversal_db], str(tmp_path / "out"))
    with pytest.raises(ValueError, match="disagree"):
        sqlite.read_catalog(spark, [path_traversal_db, conflicting_db])
    with pytest.raises(FileNotFoundError):
        sqlite.read_catalog(spark, f"{tmp_path}/*.missing")
