"""Tests that streaming jobs match their batch equivalents after failures and restarts."""

import os
import re
from datetime import date, datetime
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tallyglass.functions.dates import start_of_day_literal
from tallyglass.functions.numbers import sum_or_zero
from tallyglass.plans.airline import facts, sales
from tallyglass.plans.epidemic import cases, duckdb_sql
from tallyglass.plans.video.metrics import COUNT_COLUMNS, VIEWS, length_category
from tallyglass.plans.video.performance import fit_deduplicated_scorer, score_videos
from tallyglass.sources.files import Folder
from tallyglass.sources.tables import read_table, read_tables
from tallyglass.streaming import jobs, runner, video
from tests.awkward_data import generate_edge_case_tables
from tests.comparison import assert_rows, connect
from tests.frames import write_data_folder


def epidemic_daily_totals(spark, data_dir):
    reports = cases.current_reports(read_table(spark, data_dir, "case_reports"))
    daily_groups = (
        cases.with_integer_counts(reports)
        .filter(cases.is_country())
        .groupBy("continent", "date")
    )
    return daily_groups.agg(
        F.count("*"), F.sum("new_cases"), F.sum("new_deaths")
    ).collect()


def vaccination_coverage(spark, data_dir):
    with connect(data_dir) as connection:
        return connection.sql(duckdb_sql.LATEST_COVERAGE).fetchall()


def daily_ticket_sales(spark, data_dir):
    bookings, tickets = read_tables(spark, data_dir, "bookings", "tickets")
    daily_bookings = facts.dated_bookings(bookings).groupBy("date").count()
    daily_counts = daily_bookings.join(
        sales.daily_tickets(tickets, bookings), "date", "left"
    ).fillna(0)
    return daily_counts.join(sales.daily_revenue(bookings), "date").collect()


def flight_occupancy(spark, data_dir):
    flights, passes, seats = read_tables(
        spark, data_dir, "flights", "boarding_passes", "seats"
    )
    distinct_passes = passes.select("flight_id", "ticket_no").distinct()
    columns = "flight_id", "aircraft_code", "boarded", "num_seats", "occupancy_rate"
    boarded_flights = facts.with_occupancy(flights, distinct_passes, seats).filter(
        "boarded > 0"
    )
    return boarded_flights.select(*columns).collect()


def video_daily_engagement(spark, data_dir):
    videos = (
        read_table(spark, data_dir, "videos").distinct().dropna(subset=["posted_at"])
    )
    daily_groups = videos.groupBy(F.col("posted_at").cast("date"), length_category())
    return daily_groups.agg(F.count("*"), *map(sum_or_zero, COUNT_COLUMNS)).collect()


def video_scoring(spark, data_dir, history):
    videos, historical_videos = (
        read_table(spark, path, "videos").distinct() for path in (data_dir, history)
    )
    is_new = F.col("posted_at") >= start_of_day_literal(video.BASELINE_END)
    scored_videos = score_videos(
        videos.filter(is_new),
        fit_deduplicated_scorer(historical_videos.filter(~is_new)),
    )
    return scored_videos.select(
        "video_id", "composite_score", "high_performing"
    ).collect()


STREAMED_TABLES = {
    epidemic_daily_totals: ["case_reports"],
    vaccination_coverage: ["case_reports", "vaccination_reports"],
    daily_ticket_sales: ["bookings", "tickets"],
    flight_occupancy: ["boarding_passes"],
    video_daily_engagement: ["videos"],
    video_scoring: ["videos"],
}


def fail_after_first_commit(monkeypatch):
    """Inject a failure after a batch is written to the job's first table, before Spark commits it."""

    def with_failure(write):
        def write_then_fail(*args):
            write(*args)
            raise RuntimeError("stopped for the test")

        return write_then_fail

    monkeypatch.setattr(Folder, "publish_json", with_failure(Folder.publish_json))
    monkeypatch.setattr(video, "write_batch", with_failure(video.write_batch))


@pytest.mark.parametrize(
    "in_one_pass", STREAMED_TABLES, ids=lambda function: function.__name__
)
def test_matches_batch_result_regardless_of_restarts_and_arrival_order(
    spark, tmp_path, monkeypatch, in_one_pass
):
    job, tables = getattr(jobs, in_one_pass.__name__), generate_edge_case_tables()
    streamed_table_names = STREAMED_TABLES[in_one_pass]
    static_tables = {name: tables[name] for name in ("flights", "seats")}
    data_dir = write_data_folder(tmp_path / "data", **static_tables)
    if job is jobs.video_scoring:
        history = write_data_folder(tmp_path / "history", videos=tables["videos"])
        job, in_one_pass = (
            partial(function, history=history) for function in (job, in_one_pass)
        )
    output_dir = str(tmp_path / "output")
    for batch_index in range(2):
        batch_tables = {
            name: tables[name][batch_index::2] for name in streamed_table_names
        }
        write_data_folder(data_dir, **batch_tables)
        if batch_index:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                fail_after_first_commit(patch)
                job(spark, data_dir, output_dir)
        assert_rows(job(spark, data_dir, output_dir), in_one_pass(spark, data_dir))


@pytest.mark.parametrize("job", [jobs.epidemic_daily_totals, jobs.vaccination_coverage])
def test_removes_country_reclassified_as_rollup(spark, tmp_path, job):
    reported_at = datetime(2021, 1, 2)
    report = {
        "report_id": 1,
        "location": "A",
        "date": date(2021, 1, 1),
        "reported_at": reported_at,
    }
    initial_tables = {
        "case_reports": [{**report, "continent": "North"}],
        "vaccination_reports": [report],
    }
    assert (
        job(
            spark, write_data_folder(tmp_path, **initial_tables), f"{tmp_path}/output"
        ).count()
        == 1
    )
    data_dir = write_data_folder(tmp_path, case_reports=[{**report, "report_id": 2}])
    assert job(spark, data_dir, f"{tmp_path}/output").isEmpty()


def test_scoring_baseline_is_frozen_on_first_run(spark, tmp_path):
    def append_videos(folder, *videos):
        rows = [
            {"video_id": n, "posted_at": datetime(2023, month, 1), VIEWS: n}
            for n, month in videos
        ]
        return write_data_folder(tmp_path / folder, videos=rows)

    history = append_videos("history", (0, 1), (2, 6))
    output_dir = f"{tmp_path}/output"
    assert_rows(
        jobs.video_scoring(spark, append_videos("data", (3, 7)), output_dir, history),
        [(3, 2.0, 1)],
    )
    data_dir = append_videos("data", (1000, 1), (1, 7))
    history = append_videos("history", (1000, 1))
    scores = jobs.video_scoring(spark, data_dir, output_dir, history)
    assert_rows(scores, [(1, 0.0, 0), (3, 2.0, 1)])


@pytest.mark.parametrize("job", [jobs.flight_occupancy, jobs.daily_ticket_sales])
def test_incremental_run_writes_only_affected_row(spark, tmp_path, job):
    tables = generate_edge_case_tables()
    tables["bookings"].append({"book_ref": "NEW", "book_date": "2023-07-05 00:12:00"})
    data_dir = write_data_folder(tmp_path / "data", **tables)
    output_dir = tmp_path / "output"
    assert job(spark, data_dir, str(output_dir)).count() > 1
    existing_files = set(output_dir.glob("*/data/*/*.parquet"))
    late_rows = [{"ticket_no": 999, "flight_id": 0, "book_ref": "NEW"}]
    job(
        spark,
        write_data_folder(data_dir, boarding_passes=late_rows, tickets=late_rows),
        str(output_dir),
    )
    new_files = set(output_dir.glob("*/data/*/*.parquet")) - existing_files
    assert spark.read.parquet(*map(str, new_files)).count() == 1


@pytest.mark.parametrize("job", [jobs.epidemic_daily_totals, jobs.vaccination_coverage])
def test_late_report_writes_one_row_per_table(spark, tmp_path, job):
    base_report = {
        "continent": "North",
        "reported_at": datetime(2021, 3, 1),
        "report_id": 1,
    }
    reports = [
        {**base_report, "location": location, "date": date(2021, 1, day)}
        for location in "ABC"
        for day in (1, 2, 3)
    ]
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    write_data_folder(data_dir, case_reports=reports, vaccination_reports=reports)
    job(spark, str(data_dir), str(output_dir))
    existing_dirs = set(output_dir.glob("*/data/*"))
    late_report = {**reports[0], "report_id": 2}
    assert (
        job(
            spark,
            write_data_folder(data_dir, case_reports=[late_report]),
            str(output_dir),
        ).count()
        == 3
    )
    new_dirs = set(output_dir.glob("*/data/*")) - existing_dirs
    assert {spark.read.parquet(str(path)).count() for path in new_dirs} == {1}


def test_booking_is_counted_once_after_clock_rollback(spark, tmp_path, monkeypatch):
    booking = {"book_ref": "A", "book_date": "2023-07-05 00:12:00", "total_amount": 100}
    data_dir = write_data_folder(
        tmp_path / "data", bookings=[booking], tickets=[booking]
    )
    run_job = partial(jobs.daily_ticket_sales, spark, data_dir, str(tmp_path))
    run_job()
    write_data_folder(data_dir, tickets=[booking])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Folder, "publish_json", Mock(side_effect=RuntimeError))
        run_job()
    # Spark replays the uncommitted batch with its offset log timestamp, so backdate that by decades.
    offset_file = tmp_path / "checkpoint/offsets/1"
    checksum_file = tmp_path / "checkpoint/offsets/.1.crc"
    offset_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offset_file.read_text())
    )
    checksum_file.write_bytes(b"")
    assert_rows(run_job(), [(date(2023, 7, 5), 1, 2, 100)])


def test_processes_new_files_regardless_of_modification_time(spark, tmp_path):
    base_video = {"posted_at": datetime(2023, 1, 1)}
    for video_id in (1, 2):
        existing_files = set(tmp_path.glob("videos.parquet/*"))
        write_data_folder(tmp_path, videos=[{**base_video, "video_id": video_id}])
        (new_file,) = set(tmp_path.glob("videos.parquet/*")) - existing_files
        if existing_files:
            os.utime(new_file, (1, 1))
        totals = jobs.video_daily_engagement(spark, str(tmp_path), f"{tmp_path}/output")
    assert_rows(totals.select("video_count"), [(2,)])


def test_job_without_input_files_returns_empty_result_and_restores_config(
    spark, tmp_path
):
    (tmp_path / "videos.parquet").mkdir()
    assert jobs.video_daily_engagement(
        spark, str(tmp_path), f"{tmp_path}/daily"
    ).isEmpty()
    assert jobs.video_scoring(
        spark, str(tmp_path), f"{tmp_path}/scores", str(tmp_path)
    ).isEmpty()
    assert not any(spark.conf.get(key, None) for key in runner.STATE_SETTINGS)


def test_output_is_readable_between_micro_batches(spark, tmp_path):
    base_video = {"posted_at": datetime(2023, 1, 1), VIEWS: 5}
    data_dir = write_data_folder(tmp_path, videos=[])
    stream = runner.read_stream(spark, data_dir, "videos")
    running_job = video.track_daily_engagement(
        stream, f"{tmp_path}/output", every="100 milliseconds"
    )
    try:
        for video_id, expected_views in ((1, 5), (2, 10)):
            write_data_folder(tmp_path, videos=[{**base_video, "video_id": video_id}])
            running_job.query.processAllAvailable()
            assert_rows(running_job.read().select("views"), [(expected_views,)])
    finally:
        running_job.query.stop()
