"""Tests for the command-line interface."""

import inspect

import pytest

from tallyglass.cli import JOB_OPTIONS, JOBS, main
from tests.comparison import assert_rows
from tests.sources.test_sqlite import database


def test_list_describes_queries_and_jobs(capsys):
    main(["list"])
    lines = [" ".join(line.split()) for line in capsys.readouterr().out.splitlines()]
    assert (
        "airline.large_aircraft The aircraft types with more than 100 seats." in lines
    )
    assert any(line.startswith("stream.flight_occupancy") for line in lines)


def test_registered_jobs_have_expected_signature():
    for name, job in JOBS.items():
        first_param, _, third_param, *options = inspect.signature(job).parameters
        assert (first_param, third_param) == ("spark", "output_dir"), name
        assert set(options) <= set(JOB_OPTIONS), name


def test_query_writes_csv_output(spark, awkward_data, tmp_path):
    options = ["--output", str(tmp_path), "--format", "csv"]
    main(["query", "airline.large_aircraft", awkward_data, *options])
    files = (tmp_path / "airline.large_aircraft").glob("*.csv")
    lines = {line for file in files for line in file.read_text().splitlines()}
    assert lines == {"aircraft_code,num_seats", "BIG,101", "IDLE,120"}


def test_sql_queries_tables_in_data_directory(spark, awkward_data, capsys):
    main(["sql", "SELECT concat('seats: ', count(*)) FROM seats", awkward_data])
    assert "seats: 334" in capsys.readouterr().out


def test_job_accepts_only_supported_options(spark, awkward_data, tmp_path):
    command = ["job", "airline.build_flight_mart", awkward_data, str(tmp_path)]
    main([*command, "--month", "2023-07"])
    assert [path.name for path in tmp_path.glob("flight_mart/*")] == [
        "departure_month=2023-07"
    ]
    with pytest.raises(SystemExit, match="does not take --titles"):
        main([*command, "--titles", "A"])


def test_job_exits_on_missing_required_option(spark, tmp_path):
    with pytest.raises(SystemExit, match="needs --history"):
        main(["job", "stream.video_scoring", str(tmp_path), str(tmp_path)])


def test_split_option_reads_csv_with_multiple_tasks(spark, tmp_path):
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("track_id,track_name\n" + f"1,{'a' * 100}\n" * 100_000)
    main(["job", "music.ingest_csv", str(csv_path), str(tmp_path), "--split"])
    tracks = spark.read.parquet(str(tmp_path / "tracks.parquet"))
    assert tracks.count() == 100_000 and len(tracks.inputFiles()) > 1


def test_query_database_binds_parameters(spark, tmp_path):
    db_path = database(
        tmp_path / "a.sqlite", "CREATE TABLE t (n INT); INSERT INTO t VALUES (1), (2);"
    )
    options = [
        "--sql",
        "SELECT n FROM t WHERE n > :least",
        "--parameters",
        '{"least": 1}',
    ]
    main(["job", "airline.query_database", db_path, str(tmp_path), *options])
    assert_rows(spark.read.parquet(f"{tmp_path}/answer"), [(2,)])


def test_zero_rate_is_not_treated_as_missing(spark, small_data, tmp_path):
    rate_options = ["--seat-cost", "0", "--seat-km-cost", "0"]
    main(["job", "airline.run_profit_study", small_data, str(tmp_path), *rate_options])
    assert_rows(
        spark.read.parquet(f"{tmp_path}/route_profit").select("cost").distinct(),
        [(0.0,)],
    )
