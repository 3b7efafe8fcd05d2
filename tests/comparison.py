"""Helpers for comparing Spark results with DuckDB results or hard-coded expected rows."""

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each table in the data folder."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_same_rows(
    actual: Iterable[Sequence], expected: Iterable[Sequence], tolerance=1e-8
):
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        matches = all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"{actual_row} instead of {expected_row}"


def assert_rows(actual: DataFrame, expected: Iterable[Sequence], tolerance=1e-8):
    """Assert that a DataFrame contains exactly the expected rows, in any order."""
    assert_same_rows(actual.collect(), expected, tolerance)


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str):
    """Assert that a DataFrame has the columns, types and rows that DuckDB computes from ``sql``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        types = (str(dtype).lower() for dtype in expected.types)
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(t, t))
            for name, t in zip(expected.columns, types)
        ]
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} instead of {expected_dtypes}"
        assert_rows(actual, expected.fetchall())


def assert_sorted(actual: DataFrame, *columns: str, descending: bool = False):
    """Assert that the rows are sorted by ``columns``, with nulls last."""
    rows = ([row[name] for name in columns] for row in actual.collect())
    keys = [[((value is None) != descending, value) for value in row] for row in rows]
    assert keys == sorted(keys, reverse=descending)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the ``explain`` output without capturing stdout, which is shared between threads."""
    sql_utils = df.sparkSession.sparkContext._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), mode)


def assert_scalable_plan(df: DataFrame):
    """Assert that a plan has no cross join, Python UDF or window over a single partition."""
    plan = get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython", plan
    ), plan
    assert not re.search(
        r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan
    ), plan


def install_plan_checks(monkeypatch: pytest.MonkeyPatch) -> None:
    """Patch DataFrame to check its plan before it is written, checkpointed, counted or collected."""

    def with_plan_check(action):
        def check_and_run(df, *args, **kwargs):
            assert_scalable_plan(df)
            return action(df, *args, **kwargs)

        return check_and_run

    monkeypatch.setattr(
        ClassicDataFrame,
        "write",
        property(with_plan_check(ClassicDataFrame.write.fget)),
    )
    for name in ("checkpoint", "collect", "count", "toArrow"):
        monkeypatch.setattr(
            ClassicDataFrame, name, with_plan_check(getattr(ClassicDataFrame, name))
        )


def _is_close(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance)
    return a == b


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, so rounding error cannot reorder otherwise distinct rows."""
    keys = [(value is None, 0 if value is None else value) for value in row]
    exact = [
        (False, 0) if isinstance(value, float) else key for value, key in zip(row, keys)
    ]
    rounded = [
        (is_null, float(f"{v:.7g}") if isinstance(v, float) else v)
        for is_null, v in keys
    ]
    return exact, rounded
