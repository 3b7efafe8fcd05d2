"""Test that every query expressible in SQL matches DuckDB and has a scalable plan."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tallyglass.cli import QUERIES
from tallyglass.operators import running, skew
from tallyglass.session import cut_lineage
from tallyglass.sources.tables import stage
from tests.comparison import assert_matches_sql, assert_rows, install_plan_checks


def get_reference_sql(name: str) -> str | None:
    study, query = name.split(".")
    return getattr(
        import_module(f"tallyglass.plans.{study}.duckdb_sql"), query.upper(), None
    )


def treat_tables_as_large(patch: pytest.MonkeyPatch) -> None:
    """Range-partition every sort, disable lookup broadcasts and detect hot keys in tiny inputs."""
    patch.setattr(running, "SMALL_TABLE_ROWS", 0)
    patch.setattr(skew, "BROADCAST_BYTES", 0)
    patch.setattr(skew, "SAMPLED_SHARE", 1.0)


@pytest.fixture(
    scope="module", params=["medium", "awkward", "awkward as if large", "empty"]
)
def comparisons(request, spark):
    """Run the selected comparisons on one dataset concurrently, since each job is small."""
    dataset, _, as_if_large = request.param.partition(" ")
    data_dir = request.getfixturevalue(f"{dataset}_data")

    def compare(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
        )

    tests = (
        test for test in request.session.items if "comparisons" in test.fixturenames
    )
    selected_queries = dict.fromkeys(test.callspec.params["name"] for test in tests)
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(6) as pool:
        install_plan_checks(patch)
        if as_if_large:
            treat_tables_as_large(patch)
        return {name: pool.submit(compare, name) for name in selected_queries}


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if not get_reference_sql(name)]
)
def test_query_without_sql_has_stable_schema(
    spark, monkeypatch, name, awkward_data, empty_data
):
    install_plan_checks(monkeypatch)
    edge_case_df = QUERIES[name](spark, awkward_data)
    empty_case_df = QUERIES[name](spark, empty_data)
    assert edge_case_df.dtypes == empty_case_df.dtypes
    assert len(edge_case_df.collect()) >= max(len(empty_case_df.collect()), 1)


@pytest.mark.parametrize("name", ["video.high_views_model", "airline.dynamic_pricing"])
def test_predictions_are_unchanged_with_large_table_plans(
    spark, monkeypatch, name, awkward_data
):
    expected = QUERIES[name](spark, awkward_data).collect()
    treat_tables_as_large(monkeypatch)
    assert_rows(QUERIES[name](spark, awkward_data), expected)


@pytest.mark.parametrize("store", [stage, cut_lineage])
def test_plan_checks_detect_cross_join_before_write(spark, monkeypatch, store):
    install_plan_checks(monkeypatch)
    with pytest.raises(AssertionError, match="Join|Cartesian"):
        store(spark.range(2).crossJoin(spark.range(2).toDF("other")))
