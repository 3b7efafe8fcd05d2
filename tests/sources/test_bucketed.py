"""Tests for tables bucketed on a shared join key."""

import pytest
from pyspark.sql import functions as F

from tallyglass.plans.airline import duckdb_sql, jobs, store
from tallyglass.session import clone_session
from tallyglass.sources import bucketed
from tallyglass.sources.bucketed import BucketedTables
from tallyglass.sources.tables import read_table
from tests.comparison import assert_matches_sql, assert_rows, get_physical_plan


@pytest.fixture
def later_session(spark):
    """A session isolated from the writer, with auto-broadcast disabled to simulate large tables."""
    return clone_session(spark, {"spark.sql.autoBroadcastJoinThreshold": -1})


def totals(tables):
    sums = tables["many"].groupBy("key").agg(F.sum("id"))
    return sums.join(tables["one"], "key", "left")


def make_join_tables(spark, key_expr):
    fact_df = spark.range(3000).select("id", F.expr(key_expr).alias("key"))
    return {
        "one": spark.range(300).selectExpr("id AS key", "-id AS label"),
        "many": fact_df,
    }


def test_latest_version_joins_and_aggregates_without_shuffle(
    spark, later_session, tmp_path
):
    for key_expr in ("id % 7", "id % 400"):
        BucketedTables.write(
            make_join_tables(spark, key_expr), "key", str(tmp_path / "a b")
        )
    result = BucketedTables.open(later_session, str(tmp_path / "a b")).per_key(totals)
    assert "SortMergeJoin" in get_physical_plan(
        result
    ) and "Exchange" not in get_physical_plan(result)
    assert_rows(result, totals(make_join_tables(spark, "id % 400")).collect())


def test_hot_keys_move_to_overflow_in_all_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bucketed, "MIN_HOT_ROWS", 10)
    tables = make_join_tables(
        spark, "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id % 400 END"
    )
    bucketed_tables = BucketedTables.write(tables, "key", str(tmp_path))
    assert_rows(
        bucketed_tables.overflow["many"].select("key").distinct(), [(5,), (None,)]
    )
    assert_rows(bucketed_tables.overflow["one"], [(5, -5)])
    assert_rows(bucketed_tables.per_key(totals), totals(tables).collect())


def test_rejects_mismatched_key_types_and_non_bucketed_directories(spark, tmp_path):
    with pytest.raises(ValueError, match="one type"):
        BucketedTables.write(make_join_tables(spark, "int(id)"), "key", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        BucketedTables.open(spark, str(tmp_path))


def test_flight_mart_avoids_shuffle_on_flight_id(
    spark, later_session, awkward_data, tmp_path
):
    jobs.bucket_by_flight(spark, awkward_data, str(tmp_path))
    bucketed_tables = BucketedTables.open(later_session, f"{tmp_path}/by_flight")
    seats = read_table(later_session, awkward_data, "seats")
    mart = bucketed_tables.per_key(
        lambda tables: store.flight_mart(**tables, seats=seats)
    )
    assert "hashpartitioning(flight_id" not in get_physical_plan(mart)
    assert_matches_sql(mart, duckdb_sql.FLIGHT_MART, awkward_data)
