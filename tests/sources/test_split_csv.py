"""Tests for reading CSV files by byte range. All test data is synthetic, and some is malformed."""

import gzip
import random

import pytest
from pyspark.sql import functions as F

from tallyglass.session import clone_session
from tallyglass.sources import csv_ranges
from tallyglass.sources.csv import read_csv, read_split_csv, write_csv
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.sources.test_csv import SCHEMA, EDGE_CASE_VALUES

HEADER = "first,n,last"
RECORD_LIKE_VALUES = [
    f"\n{HEADER}\n",
    'a,1,b\n"a",2,"b"\n',
    '"\n"',
    "\n\n\n",
    "\r\n\r\n",
    '\n""\n',
]


def make_edge_case_rows(count):
    rng = random.Random(0)
    values = EDGE_CASE_VALUES[:-1] + RECORD_LIKE_VALUES
    return [(rng.choice(values), n, rng.choice(values)) for n in range(count)]


def as_csv(rows, ending="\n", first_record_no=0):
    """Return the CSV bytes and the rows prefixed with their record and line numbers."""

    def format_field(value):
        if isinstance(value, str) and (not value or set(value) & set(',"\r\n')):
            return '"' + value.replace('"', '""') + '"'
        return "" if value is None else str(value)

    text, numbered_rows = HEADER + ending, []
    for record_no, row in enumerate(rows, first_record_no):
        numbered_rows.append((record_no, text.count("\n") + 1, *row))
        text += ",".join(map(format_field, row)) + ending
    return text.encode(), numbered_rows


def read(spark, path, range_bytes=None):
    return read_split_csv(
        spark, str(path), SCHEMA, numbered=True, range_bytes=range_bytes
    )


@pytest.mark.parametrize(
    ("count", "range_bytes", "batch_rows", "ending"),
    [
        (6, 5, 100, "\n"),
        (150, 97, 1, "\r\n"),
        (400, 700, 7, "\n\n"),
        (400, None, 3, "\n"),
    ],
)
def test_range_and_batch_sizes_do_not_affect_records(
    spark, tmp_path, count, range_bytes, batch_rows, ending
):
    content, expected = as_csv(make_edge_case_rows(count), ending)
    (tmp_path / "a.csv").write_bytes(content)
    session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    assert_rows(read(session, tmp_path, range_bytes), expected)


def test_preserves_unescaped_quotes_in_values(spark, tmp_path):
    lines = [
        '12" cut,1,"two',
        'lines"',
        '"Hi" she said,2,"padded" ',
        'bare\rreturn,3,a""b"',
    ]
    (tmp_path / "a.csv").write_bytes("\n".join([HEADER, *lines]).encode())
    expected = [
        (0, 2, '12" cut', 1, "two\nlines"),
        (1, 4, '"Hi" she said', 2, "padded"),
        (2, 5, "bare\rreturn", 3, 'a""b"'),
    ]
    assert_rows(read(spark, tmp_path, 9), expected)


@pytest.mark.parametrize(("ending", "batch_rows"), [("\n", 10_000), ("\r\n", 5)])
def test_matches_spark_reader_on_nonstandard_quoting(
    spark, tmp_path, ending, batch_rows
):
    rng = random.Random(1)

    def random_text(*tokens):
        return "".join(rng.choices(tokens, k=rng.randrange(4)))

    def random_field():
        quoted = '"' + random_text("é", ",", '""', "\n", " ") + '"'
        unquoted = rng.choice(["a", " b", "\t"]) + random_text("c", '"', " ", "d\re")
        return rng.choice(["", quoted]) + rng.choice(["", unquoted])

    records = [
        HEADER,
        *(f"{random_field()},{n},{random_field()}" for n in range(3000)),
        "",
    ]
    (tmp_path / "a.csv").write_bytes(ending.join(records).encode())
    expected = read_csv(spark, str(tmp_path), SCHEMA, split=False).collect()
    session = clone_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    )
    assert len(expected) == 3000
    assert_rows(
        read_split_csv(session, str(tmp_path), SCHEMA, range_bytes=1500), expected
    )


def test_reads_record_spanning_multiple_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_ranges, "EDGE_BYTES", 50)
    content, expected = as_csv(
        [("a", 0, "b"), ("x,1,y\n" * 900, 1, "z" * 3000), ("c", 2, None)]
    )
    (tmp_path / "a.csv").write_bytes(content)
    assert_rows(read(spark, tmp_path, 1000), expected)


def test_record_numbers_continue_across_bom_empty_and_gzip_files(spark, tmp_path):
    (first_csv, first_rows), (last_csv, last_rows) = as_csv(
        make_edge_case_rows(30)
    ), as_csv(make_edge_case_rows(9), "\n", 30)
    files = {
        "a #1.csv": b"\xef\xbb\xbf" + first_csv[:-1],
        "b.csv": HEADER.encode(),
        "c.csv": b"\n",
    }
    for name, content in {
        **files,
        "d.csv": b"",
        "e.csv.gz": gzip.compress(last_csv),
    }.items():
        (tmp_path / name).write_bytes(content)
    assert_rows(read(spark, tmp_path, 100), first_rows + last_rows)


def test_large_file_is_split_automatically_and_matches_unsplit_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_ranges, "MAX_RANGE_BYTES", 100_000)
    path = write_csv(
        make_df(spark, SCHEMA, make_edge_case_rows(40_000)).coalesce(1),
        str(tmp_path),
        "one",
    )
    session = clone_session(spark)
    split_df = read_csv(session, path)
    session.conf.set("spark.sql.files.maxPartitionBytes", "12345")
    assert_rows(split_df, read_csv(spark, path, split=False).collect())
    assert (
        split_df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 10_000
    )


def test_reads_from_hadoop_filesystem(spark, tmp_path):
    content, expected = as_csv(make_edge_case_rows(50))
    (tmp_path / "a.csv").write_bytes(content)
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.texts.link./exports", tmp_path.as_uri())
    assert_rows(read(spark, "viewfs://texts/exports/a.csv", 200), expected)


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("last,n,first\na,1,b\n", "header does not conform"),
        (f"{HEADER}\na,1,b,extra\n", "Malformed CSV between lines 1 and 2"),
        (f"{HEADER}\na,many,b\n", "n needs a bigint"),
        (f'{HEADER}\na,1,"b\nc,2,d\n', "never closed"),
        (f'{HEADER}\nsay "a,b",1,c\n', "Expected 3 columns, got 4"),
    ],
)
def test_rejects_malformed_file(spark, tmp_path, content, message):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        read(spark, tmp_path).collect()


def test_rejects_file_modified_between_passes(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"{HEADER}\nlong text,1,b\n")
    df = read(spark, tmp_path)
    (tmp_path / "a.csv").write_text(f"{HEADER}\naa,1,b\naa,2,b\n")
    with pytest.raises(Exception, match="changed while it was being read"):
        df.collect()
