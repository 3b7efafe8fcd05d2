"""Tests for Parquet tables, the catalog, batches and merged tables."""

from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pytest
from pyspark.sql import functions as F

from tallyglass.sources import catalog, tables
from tallyglass.sources.batches import (
    Batch,
    iter_quarterly_batches,
    read_batches,
    write_batch,
)
from tallyglass.sources.csv import write_csv
from tallyglass.sources.files import Folder
from tallyglass.sources.ledger import arrivals
from tallyglass.sources.merged import LayeredTable, MergedTable, UpsertTable
from tallyglass.sources.schemas import SchemaMismatch
from tests.comparison import assert_rows
from tests.frames import make_df, write_data_folder

SCHEMA = "day date, n bigint"
JANUARY = date(2023, 1, 5)
FEBRUARY = date(2023, 2, 5)
A, B, C = (Batch(name, "1") for name in "abc")


def add_up(rows):
    return rows.groupBy("day").agg(F.sum("n").alias("n"))


@pytest.fixture
def merged(spark, tmp_path):
    return MergedTable(spark, str(tmp_path / "table"), SCHEMA)


def test_schema_validation_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = make_df(spark, "aircraft_code int, extra int, SEAT_NO string", [])
    tables.write_table(invalid_df, str(tmp_path), "seats.parquet")
    expected_error = (
        "aircraft_code should be string but is int; fare_conditions .* missing$"
    )
    with pytest.raises(SchemaMismatch, match=expected_error):
        tables.read_checked_tables(spark, str(tmp_path), "seats")


def test_inline_table_uses_declared_schema(spark):
    df = tables.inline_table(spark, [("a", 1), (None, None)], "name string, x double")
    assert df.dtypes == [("name", "string"), ("x", "double")]
    assert_rows(df, [("a", 1.0), (None, None)])


def test_write_reports_overwrites_only_report_directories(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    for num_rows in (5, 2):
        reports = tables.write_reports(
            spark, str(tmp_path), {"report": lambda: spark.range(num_rows)}
        )
    assert reports["report"].count() == 2
    assert (tmp_path / "notes.txt").read_text() == "kept"


WRITERS = {
    "table": tables.write_table,
    "partitioned": partial(tables.write_partitioned_table, by="n"),
    "batch": lambda rows, folder, name: write_batch(
        rows, folder, name.removeprefix("batch=")
    ),
    "csv": write_csv,
}


@pytest.mark.parametrize("kind", WRITERS)
def test_overwrites_only_previous_outputs_including_partial_writes(
    spark, tmp_path, kind
):
    write = WRITERS[kind]
    df = make_df(spark, SCHEMA, [(JANUARY, 1)])
    file, folder, output_dir = (tmp_path / f"batch={name}" for name in "abc")
    folder.mkdir()
    for name, unmanaged_file in ((file.name, file), (folder.name, folder / ".notes")):
        unmanaged_file.write_text("kept")
        with pytest.raises(FileExistsError):
            write(df, str(tmp_path), name)
        assert unmanaged_file.read_text() == "kept"

    failing_df = df.withColumn(
        "day", F.raise_error(F.lit("stopped for the test")).cast("date")
    )
    with pytest.raises(Exception, match="stopped for the test"):
        write(failing_df, str(tmp_path), output_dir.name)
    (output_dir / "_temporary").mkdir(parents=True, exist_ok=True)
    for _ in range(2):
        write(df, str(tmp_path), output_dir.name)
    reader = spark.read.format("csv" if kind == "csv" else "parquet").option(
        "header", True
    )
    assert reader.load(str(output_dir)).count() == 1


def test_registered_views_are_isolated_by_prefix_and_dropped_on_exit(spark):
    with catalog.registered(spark, {"a": spark.range(1)}):
        with catalog.registered(
            spark, {"a": spark.range(2), "b": spark.range(3)}
        ) as prefix:
            views = catalog.list_tables(spark, prefix)
    assert {name: df.count() for name, df in views.items()} == {"a": 2, "b": 3}
    assert catalog.list_tables(spark, prefix) == {}


def test_staging_table_appends_by_position_and_is_empty_when_recreated(spark, tmp_path):
    staging = catalog.StagingTable(
        spark, "a", "at timestamp_ntz, n decimal(18,0)", str(tmp_path)
    )
    for _ in range(2):
        staging.drop()
        staging.create()
        assert staging.read().isEmpty()
        staging.append(make_df(spark, "n date, other bigint", [(JANUARY, 10**17)]))
        assert_rows(staging.read(), [(datetime(2023, 1, 5), Decimal(10**17))])
    with pytest.raises(ValueError, match="2 columns"):
        staging.append(spark.range(1))


def test_staging_does_not_drop_unrelated_table_with_same_name(spark, tmp_path):
    staging = catalog.StagingTable(spark, "taken", "id bigint", str(tmp_path))
    staging.create()
    staging.drop()
    spark.range(3).write.saveAsTable(staging.name)
    with pytest.raises(ValueError, match="is not the staging table"):
        staging.drop()
    assert spark.table(staging.name).count() == 3


def test_quarterly_batches_split_exactly_at_quarter_boundary(spark):
    new_year = datetime(2023, 1, 1)
    timestamps = [new_year - datetime.resolution, new_year, datetime(2023, 9, 1)]
    df = make_df(spark, "at timestamp_ntz", [(timestamp,) for timestamp in timestamps])
    batches = iter_quarterly_batches(df, "at")
    actual = [
        (batch.name, *(row.at for row in batch_df.collect()))
        for batch, batch_df in batches
    ]
    assert actual == list(zip(["2022Q4", "2023Q1", "2023Q3"], timestamps))


def test_batch_version_depends_on_content_but_not_row_order(spark):
    def get_batch(*rows):
        df = make_df(spark, "at date, a int, b int", [(JANUARY, *row) for row in rows])
        return next(iter_quarterly_batches(df, "at"))[0]

    assert get_batch((1, 2), (3, 4)) == get_batch((3, 4), (1, 2))
    assert (
        len(
            {
                get_batch((1, None)),
                get_batch((None, 1)),
                get_batch((1, None), (1, None)),
            }
        )
        == 3
    )


def test_merge_is_idempotent_per_batch(spark, merged):
    assert merged.read().isEmpty()
    for batch, rows in (
        (A, [(JANUARY, 1), (None, 2)]),
        (B, [(JANUARY, 4)]),
        (C, []),
    ) * 2:
        merged.merge(batch, make_df(spark, SCHEMA, rows), add_up)
    assert all(map(merged.has, (A, B, C))) and not merged.has(Batch("a", "2"))
    assert_rows(merged.read(), [(JANUARY, 5), (None, 2)])


def test_write_batch_overwrites_existing_batch(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_batches(spark, path, SCHEMA).isEmpty()
    for batch_name in "aba":
        write_batch(make_df(spark, SCHEMA, [(JANUARY, 1)]), path, batch_name)
    assert_rows(read_batches(spark, path, SCHEMA), [(JANUARY, 1)] * 2)


def test_merge_interrupted_before_commit_leaves_table_unchanged(
    spark, merged, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    batch_df = make_df(spark, SCHEMA, [(JANUARY, 1)])
    merged.merge(A, batch_df, add_up)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Folder, "publish_json", raise_interrupt)
        merged.merge(B, batch_df, add_up)
    assert_rows(merged.read(), [(JANUARY, 1)])
    merged.merge(B, batch_df, add_up)
    assert_rows(merged.read(), [(JANUARY, 2)])


def test_upsert_writes_only_changed_keys_and_supports_deletes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tallyglass.sources.merged.LAYERS_PER_MERGE", 3)
    table = UpsertTable(spark, str(tmp_path), SCHEMA, ["day"])

    def upsert(batch, days, rows):
        table.revise(
            batch,
            make_df(spark, "day date", [*zip(days)]),
            make_df(spark, SCHEMA, rows),
        )

    upsert(A, [JANUARY, FEBRUARY], [(JANUARY, 1), (FEBRUARY, 1), (FEBRUARY, 2)])
    existing_files = set(table.read().inputFiles())
    upsert(B, [FEBRUARY], [(FEBRUARY, 3)])
    assert (
        spark.read.parquet(*set(table.read().inputFiles()) - existing_files).count()
        == 1
    )
    assert_rows(table.read(), [(JANUARY, 1), (FEBRUARY, 3)])
    upsert(C, [JANUARY], [])
    assert_rows(table.read(), [(FEBRUARY, 3)])


def test_reads_incrementally_unless_processed_file_changed(spark, tmp_path):
    def ingest_tickets(*tickets, fail=False):
        if tickets:
            write_data_folder(
                tmp_path / "a b", tickets=[{"ticket_no": n} for n in tickets]
            )
        with arrivals(spark, f"{tmp_path}/a b", "tickets", f"{tmp_path}/output") as (
            _,
            added_df,
        ):
            if fail:
                raise KeyboardInterrupt
            return added_df and sorted(row.ticket_no for row in added_df.collect())

    assert (ingest_tickets(1), ingest_tickets(), ingest_tickets(2, 3)) == (
        None,
        [],
        [2, 3],
    )
    with pytest.raises(KeyboardInterrupt):
        ingest_tickets(4, fail=True)
    assert ingest_tickets(5) == [4, 5]
    next(tmp_path.glob("a b/tickets.parquet/*")).touch()
    assert (ingest_tickets(), ingest_tickets()) == (None, [])


def test_quarterly_batches_skip_quarters_without_added_rows(spark):
    df = make_df(
        spark,
        "at timestamp_ntz",
        [(datetime(2023, month, 1),) for month in (1, 11, 12)],
    )
    ((batch, batch_df),) = iter_quarterly_batches(
        df, "at", added=df.filter("month(at) = 12")
    )
    assert (batch, batch_df.count()) == ([*iter_quarterly_batches(df, "at")][1][0], 2)


def test_writer_compacts_layers_and_expires_only_its_own(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tallyglass.sources.merged.KEPT_VERSIONS", 1)
    monkeypatch.setattr("tallyglass.sources.merged.LAYERS_PER_MERGE", 3)
    batch_df = make_df(spark, SCHEMA, [(JANUARY, 1)])
    LayeredTable(spark, str(tmp_path), SCHEMA, add_up).add(
        Batch("stream", "0"), batch_df
    )
    (previous_writer_layer,) = (tmp_path / "data").iterdir()
    table = LayeredTable(spark, str(tmp_path), SCHEMA, add_up)
    for batch_id in (0, 1, 1, *range(2, 10)):
        table.add(Batch("stream", str(batch_id)), batch_df)
    assert_rows(table.read(), [(JANUARY, 10)])
    assert len(table.read().inputFiles()) == 2
    assert (
        previous_writer_layer.exists() and len(list((tmp_path / "data").iterdir())) == 3
    )


def test_publish_json_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path / "new, {odd}"))
    assert folder.names() == []
    folder.publish_json("a.json", {"é": 0.1})
    with pytest.raises(FileExistsError):
        folder.publish_json("a.json", {})
    assert (folder.names(), folder.read_json("a.json")) == (["a.json"], {"é": 0.1})
