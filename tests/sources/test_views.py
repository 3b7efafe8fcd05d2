"""Tests for views persisted in a data directory."""

import shutil

import pytest
from pyspark.errors import AnalysisException

from tallyglass.cli import main
from tallyglass.session import clone_session
from tallyglass.sources.tables import append_table, write_table
from tallyglass.sources.views import ViewStore
from tests.comparison import assert_rows, get_physical_plan

VIEWS = {
    "total": "SELECT sum(id) AS total FROM {evens} WHERE string(id) RLIKE '^.{{1,3}}$' -- short",
    "evens": "SELECT id FROM {numbers} WHERE id % 2 = 0",
}


@pytest.fixture
def store(spark, tmp_path):
    write_table(spark.range(5), str(tmp_path / "data"), "numbers.parquet")
    view_store = ViewStore(spark, str(tmp_path / "data"))
    view_store.publish(VIEWS)
    return view_store


def test_copied_store_opens_in_new_session_and_reflects_appended_rows(
    spark, store, tmp_path
):
    copied_dir = str(shutil.copytree(store.data_dir, tmp_path / "elsewhere"))
    append_table(spark.range(10, 12), copied_dir, "numbers.parquet")
    assert_rows(ViewStore(clone_session(spark), copied_dir).open("total"), [(16,)])
    assert_rows(store.open("total"), [(6,)])


def test_views_are_not_materialized_and_support_filter_pushdown(store, tmp_path):
    dependencies = [(name, view["reads"]) for name, view in store.definitions().items()]
    assert dependencies == [("evens", ["numbers"]), ("total", ["evens"])]
    assert not list(tmp_path.glob("data/views/**/*.parquet"))
    assert "GreaterThan(id,1)" in get_physical_plan(
        store.open("evens").filter("id > 1"), "formatted"
    )


def test_replaces_views_individually_or_in_bulk(store):
    store.define("evens", "SELECT 2 * id AS id FROM {numbers}")
    assert_rows(store.open("total"), [(20,)])
    store.drop("total")
    store.publish({"constant": "SELECT '{{}}' AS braces"})
    assert_rows(store.open("constant"), [("{}",)])
    with pytest.raises(KeyError, match="no view evens"):
        store.open("evens")


def test_invalid_changes_leave_definitions_unchanged(spark, store):
    original_definitions = store.definitions()
    spark.range(1).createOrReplaceTempView("only_in_this_session")
    invalid_definitions = [
        ("evens", "SELECT id FROM {total}", "read each other"),
        ("evens", "SELECT id AS renamed FROM {numbers}", "UNRESOLVED_COLUMN"),
        ("other", "SELECT * FROM {missing}", "needs missing"),
        ("other", "SELECT * FROM only_in_this_session", "NOT_FOUND"),
        ("other", "DROP VIEW only_in_this_session", "SYNTAX"),
        ("numbers", "SELECT 1", "cannot be the name"),
    ]
    for name, sql, message in invalid_definitions:
        with pytest.raises((ValueError, AnalysisException), match=message):
            store.define(name, sql)
    with pytest.raises(ValueError, match="total needs evens"):
        store.drop("evens")
    assert store.definitions() == original_definitions


def test_rejects_view_with_schema_drift(spark, store):
    write_table(
        spark.range(5).selectExpr("double(id) AS id"), store.data_dir, "numbers.parquet"
    )
    with pytest.raises(ValueError, match="evens was published as struct<id:bigint>"):
        store.open("total")


def test_append_rejects_unmanaged_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="not an output"):
        append_table(spark.range(1), str(tmp_path.parent), tmp_path.name)


def test_cli_can_query_stored_views(store, capsys):
    main(["sql", "SELECT concat('total: ', total) FROM total", store.data_dir])
    assert "total: 6" in capsys.readouterr().out
