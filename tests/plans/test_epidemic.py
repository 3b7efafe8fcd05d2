"""Tests for the epidemic study's sort orders, side outputs and reruns. All data is synthetic."""

import subprocess
import sys
from datetime import date, datetime
from unittest.mock import Mock

import pytest

from tallyglass.plans.epidemic import (
    cases,
    duckdb_sql,
    jobs,
    quality,
    queries,
    series,
    store,
    vaccinations,
    views,
)
from tallyglass.sources.batches import Batch, iter_quarterly_batches
from tallyglass.sources.tables import read_table
from tests.awkward_data import generate_edge_case_tables
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    assert_sorted,
    get_physical_plan,
)
from tests.frames import table, write_data_folder

DAY = date(2021, 1, 1)


def report(report_id: int, **overrides) -> dict:
    defaults = {"location": "A", "continent": "North", "date": DAY}
    return {
        "report_id": report_id,
        "reported_at": datetime(2021, 1, 2),
        **defaults,
        **overrides,
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.country_rows,
        queries.base_series,
        queries.fatality_rate,
        queries.infection_rate,
        queries.vaccination_coverage,
        queries.staged_coverage,
    ],
)
def test_series_are_sorted_by_location_and_date(spark, awkward_data, query):
    assert_sorted(query(spark, awkward_data), "location", "date")


@pytest.mark.parametrize(
    "query",
    [
        queries.peak_infection,
        queries.infection_timeline,
        queries.deaths_by_country,
        queries.deaths_per_population,
        queries.continent_peak_deaths,
        queries.continent_deaths,
    ],
)
def test_rankings_are_sorted_descending(spark, awkward_data, query):
    ranking = query(spark, awkward_data)
    assert_sorted(ranking, ranking.columns[-1], descending=True)


def test_deaths_compare_numerically_and_continent_peak_is_max_of_countries(spark):
    deaths = [("A", "9"), ("A", "10"), ("B", "7")]
    rows = [
        report(n, location=name, total_deaths=total)
        for n, (name, total) in enumerate(deaths)
    ]
    reports = table(spark, "case_reports", rows)
    assert_rows(cases.deaths_by_country(reports), [("A", 10), ("B", 7)])
    assert_rows(cases.continent_peak_deaths(reports), [("North", 10)])


def test_duplicate_joined_rows_each_increment_running_total(spark):
    duplicates = table(spark, "case_reports", [report(1, population=10)] * 2)
    doses = table(spark, "vaccination_reports", [report(1, new_vaccinations="6")])
    coverage = vaccinations.vaccination_coverage(
        vaccinations.pair_reports(duplicates, doses)
    )
    assert_rows(coverage.select(coverage.columns[-2:]), [(6, 60.0), (12, 120.0)])


def test_exploration_is_idempotent(spark, small_data, tmp_path):
    for _ in range(2):
        jobs.run_exploration(spark, small_data, str(tmp_path))
    assert_matches_sql(
        spark.table(views.COVERAGE_VIEW), duckdb_sql.STAGED_COVERAGE, small_data
    )
    folders = [folder for folder in tmp_path.iterdir() if folder.name != "staging"]
    assert len(folders) == 9
    for folder in folders:
        sql = getattr(duckdb_sql, folder.name.upper())
        assert_matches_sql(spark.read.parquet(str(folder)), sql, small_data)


def test_exploration_joins_once_and_preserves_user_tables(
    spark, small_data, tmp_path, monkeypatch
):
    table_names = ["vaccination_staging", views.COVERAGE_VIEW]
    for name in table_names:
        spark.range(3).write.saveAsTable(f"default.{name}")
    monkeypatch.setattr(
        vaccinations, "pair_reports", Mock(wraps=vaccinations.pair_reports)
    )
    jobs.run_exploration(spark, small_data, str(tmp_path))
    assert vaccinations.pair_reports.call_count == 1
    assert [spark.table(f"default.{name}").count() for name in table_names] == [3, 3]


def test_clean_series_normalizes_locations_and_fills_gaps(spark):
    jan_1, jan_2, jan_3 = (date(2021, 1, day) for day in (1, 2, 3))
    reports = [
        report(1, population=100, total_cases=5, new_cases=5, total_deaths="1"),
        report(2, date=jan_3, new_cases=99),
        report(
            3, date=jan_3, location="a ", population=0, new_cases=2, total_deaths="2.7"
        ),
    ]
    doses = [report(1, date=date(2020, 5, 5), new_vaccinations="7")]
    doses += [report(2, date=jan_2, new_vaccinations="-2")]
    feeds = table(spark, "case_reports", reports * 2), table(
        spark, "vaccination_reports", doses
    )
    assert_rows(
        series.clean_series(*feeds),
        [
            ("A", jan_1, True, "North", 100, 5, 1, 5.0, 7),
            ("A", jan_2, False, "North", 100, 5, 1, 5.0, 5),
            ("A", jan_3, True, "North", 100, 5, 2, 3.5, 5),
        ],
    )


def test_continent_population_counts_each_country_once(spark):
    reports = [
        report(1, population=1000, total_deaths="9"),
        report(
            2, location="a ", date=date(2021, 1, 2), population=2000, total_deaths="4"
        ),
        report(3, location="B", population=3000, total_deaths="1"),
        report(4, location="C", population=9000, total_deaths="n/a"),
    ]
    result = series.continent_deaths_per_population(
        table(spark, "case_reports", reports)
    )
    assert_rows(result, [("North", 2, 10, 5000, 2000.0)])


def test_dashboard_refresh_overwrites_extracts(
    spark, small_data, awkward_data, tmp_path
):
    jobs.refresh_dashboard(spark, small_data, str(tmp_path))
    result = jobs.refresh_dashboard(spark, awkward_data, str(tmp_path))
    assert_matches_sql(result, duckdb_sql.DASHBOARD_JOB, awkward_data)
    extracts = {"continent_deaths", "peak_infection", "timeline", "totals"}
    assert {folder.name for folder in tmp_path.iterdir()} == extracts


def test_validation_casts_valid_reports_and_quarantines_invalid_ones_unchanged(
    spark, tmp_path
):
    data_dir = write_data_folder(
        tmp_path / "data",
        case_reports=[
            *[report(1, population=5, new_deaths=" -2.5 ", total_deaths="")] * 2,
            report(2, population=0, new_deaths="1,234"),
            report(3, new_deaths="1"),
            report(4, continent=None),
        ],
        vaccination_reports=[report(1, new_vaccinations="n/a")],
    )
    jobs.validate_reports(spark, data_dir, str(tmp_path))

    def read_output(name: str, *columns: str):
        return spark.read.parquet(str(tmp_path / name)).select("report_id", *columns)

    assert_rows(
        read_output("case_reports/accepted", "new_deaths"), [(1, -2), (4, None)]
    )
    rejected = [(2, "1,234", "unreadable_count"), (3, "1", "bad_population")]
    assert_rows(
        read_output("case_reports/quarantine", "new_deaths", "verdict"), rejected
    )
    assert_rows(
        read_output("vaccination_reports/quarantine", "new_vaccinations"), [(1, "n/a")]
    )


def test_upsert_resumes_and_is_independent_of_batch_order(
    spark, awkward_data, tmp_path
):
    reports = read_table(spark, awkward_data, "case_reports")
    target = store.current_reports_table(spark, str(tmp_path))
    (_, oldest_df), *_, latest = batches = list(
        iter_quarterly_batches(reports, "reported_at")
    )
    store.merge_reports(target, *latest)
    store.upsert_reports(reports, str(tmp_path))
    store.merge_reports(target, Batch("delivered again", "1"), oldest_df)
    assert len(list(tmp_path.glob("*/batches/*.json"))) == len(batches) + 1 == 5
    assert_matches_sql(target.read(), duckdb_sql.REPORT_UPSERT, awkward_data)


def test_upsert_ingests_late_arriving_rows_for_merged_quarters(spark, tmp_path):
    reports = generate_edge_case_tables()["case_reports"]
    for batch in (reports[::2], reports[1::2], [report(999, location="Late")], []):
        data_dir = write_data_folder(tmp_path / "data", case_reports=batch)
        current = jobs.upsert_reports(spark, data_dir, str(tmp_path))
        assert_matches_sql(current, duckdb_sql.REPORT_UPSERT, data_dir)


def test_view_is_replaced_and_parameters_are_bound_as_literals(spark):
    name = "A' OR 'x' = 'x"
    views.publish_country_reports(
        table(spark, "case_reports", [report(9, location=name)])
    )
    reports = table(
        spark, "case_reports", [report(1, location=name, new_deaths="4"), report(2)]
    )
    sql = "SELECT report_id, new_deaths FROM country_reports WHERE location = :name"
    assert_rows(views.query_country_reports(reports, sql, {"name": name}), [(1, 4)])


def test_view_supports_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(queries.view_query(spark, small_data), "formatted")
    assert "GreaterThanOrEqual(date,2020-10-01)" in plan
    assert "total_deaths" not in plan


def test_views_expose_appended_reports_to_another_application(
    spark, tmp_path, pytestconfig
):
    def write_feeds(name, *reports):
        return write_data_folder(tmp_path / name, **dict.fromkeys(jobs.FEEDS, reports))

    output_dir = str(tmp_path / "output")
    jobs.publish_views(
        spark, write_feeds("replaced", report(9, location="Gone")), output_dir
    )
    initial = jobs.publish_views(
        spark, write_feeds("first", report(1, new_vaccinations="5")), output_dir
    )
    assert_rows(initial, [("A", DAY, "North", None, 5, 5, None)])
    update_dir = write_feeds(
        "later", report(2, new_vaccinations=" 30.9", population=200)
    )
    for _ in range(2):
        jobs.append_reports(spark, update_dir, output_dir)

    sql = "SELECT concat(count(*), ' at ', max(percent_population_vaccinated)) FROM daily_coverage"
    command = [sys.executable, "-m", "tallyglass", "sql", sql, output_dir]
    result = subprocess.run(
        command, cwd=pytestconfig.rootpath, capture_output=True, text=True
    )
    assert "1 at 15.0" in result.stdout, result.stderr
    with pytest.raises(ValueError, match="their own folder"):
        jobs.publish_views(spark, output_dir, f"{output_dir}/")


def test_deaths_per_million_use_latest_valid_current_report(spark):
    reports = [
        report(1, population=2000, total_deaths="900"),
        report(2, population=2000, total_deaths="9"),
        report(3, population=2000, total_deaths="n/a", date=date(2021, 1, 2)),
        report(4, population=0, total_deaths="5", location="B"),
        report(5, population=10, total_deaths="5", location="World", continent=None),
    ]
    result = cases.deaths_per_population(table(spark, "case_reports", reports))
    assert_rows(result, [("A", DAY, 2000, 9, 4500.0)])


def test_location_variants_map_to_most_frequent_spelling_across_feeds(spark):
    names = {
        "case_reports": ["AY", "AY", "Ay", "Bo"],
        "vaccination_reports": ["Ay", "Ay", "Ay "],
    }
    feeds = (
        table(spark, feed, [report(1, location=n) for n in names[feed]])
        for feed in names
    )
    assert_rows(
        quality.find_location_variants(*feeds), [("AY", "Ay", 2), ("Ay ", "Ay", 1)]
    )
