"""Tests for lossless CSV round trips and schema validation. All test data is synthetic."""

import csv
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from tallyglass.sources.csv import read_csv, write_csv
from tests.comparison import assert_rows, assert_same_rows
from tests.frames import make_df

SCHEMA = "first string, n bigint, last string"
EDGE_CASE_VALUES = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "\\N",
    '"',
    '""',
    'a"b',
    ",",
    "\\",
    '\\"',
    "#x",
    "first",
]
EDGE_CASE_VALUES += [
    "\n",
    "\r",
    "a\r\nb",
    "a\n\nb",
    "\t",
    "\0",
    "﻿x",
    "é",
    "🔥",
    "x" * 100_000,
]


def assert_round_trip(spark, output_dir, schema, rows):
    path = write_csv(make_df(spark, schema, rows), str(output_dir), "export")
    assert_rows(read_csv(spark, path, schema), rows, tolerance=0)
    return path


def test_edge_case_strings_round_trip_and_parse_with_stdlib_csv(spark, tmp_path):
    rows = [(text, index, text) for index, text in enumerate(EDGE_CASE_VALUES)] + [
        (None, None, None)
    ]
    path = assert_round_trip(spark, tmp_path, SCHEMA, rows)
    actual = []
    for file in Path(path).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            actual += [(row["last"],) for row in csv.DictReader(csv_file)]
    assert_same_rows(actual, [(last or "",) for _, _, last in rows])


def test_special_character_combinations_round_trip(spark, tmp_path):
    values = [
        "".join(chars)
        for length in range(5)
        for chars in product('",\\\r\n\t #a\0', repeat=length)
    ]
    assert_round_trip(
        spark, tmp_path, SCHEMA, list(zip(values, range(len(values)), reversed(values)))
    )


def test_round_trip_preserves_timestamp_and_double_precision(spark, tmp_path):
    rows = [
        (datetime(2023, 3, 12, 2, 30, 0, 1), 0.1 + 0.2),
        (datetime(1, 1, 1), -1e-300),
    ]
    assert_round_trip(spark, tmp_path, "at timestamp_ntz, x double", rows)


@pytest.mark.parametrize(
    ("content", "message"),
    [
        ("last,n,first\na,1,b\n", "header does not conform"),
        ("first,n\na,1\n", "Number of column"),
        ("first,n,last\na,1,b,extra\n", "MALFORMED"),
        ("first,n,last\na,many,b\n", "n needs a bigint"),
    ],
)
def test_read_fails_if_any_file_is_malformed(spark, tmp_path, content, message):
    (tmp_path / "good.csv").write_text("first,n,last\na,1,b\n")
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(Exception, match=message):
        read_csv(spark, str(tmp_path), SCHEMA).collect()


def test_reads_quoted_fields_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'"first","n","last"\r\n"x\r\ny","",z\r\n')
    assert_rows(read_csv(spark, str(tmp_path), SCHEMA).drop("first"), [(None, "z")])
    assert_rows(read_csv(spark, str(tmp_path), SCHEMA, "\r\n"), [("x\r\ny", None, "z")])


def test_reads_single_line_records_with_multi_line_disabled(spark, tmp_path):
    (tmp_path / "a.csv").write_text('first,n,last\n"a,b",1,""\n,,\n')
    df = read_csv(spark, str(tmp_path), SCHEMA, multi_line=False)
    assert_rows(df, [("a,b", 1, ""), (None, None, None)])


def test_schema_inference_considers_all_rows(spark, tmp_path):
    header = "whole,fraction,huge,word,day,blank\n"
    (tmp_path / "a.csv").write_text(header + "1,1,1,1,2023-01-01,\n" * 3000)
    (tmp_path / "b.csv").write_text(
        header + f'{-(2**63)},1.5e3,{2**63},NaN,2023-01-01,""\n'
    )
    types = [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes]
    assert types == ["bigint", "double", "double", "string", "string", "string"]
