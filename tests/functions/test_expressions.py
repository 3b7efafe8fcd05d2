"""Boundary-value tests for column expressions. The malformed text is synthetic."""

import math
from datetime import date, datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyglass.functions import (
    aggregates,
    bands,
    columns,
    dates,
    distributions,
    numbers,
)
from tallyglass.functions.bands import Band
from tests.frames import make_df


def evaluate(spark, data_type, values, expression):
    df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def assert_maps(spark, data_type, expression, cases):
    assert dict(zip(cases, evaluate(spark, data_type, cases, expression))) == cases


def test_parse_count_truncates_toward_zero_and_returns_null_if_invalid(spark):
    valid = {"12": 12, "12.7": 12, " 12 ": 12, "-3.9": -3, "+4": 4, "007": 7, "-0.5": 0}
    boundary = {
        str(2**63 - 1): 2**63 - 1,
        f"{2**63 - 1}.99": 2**63 - 1,
        str(2**63): None,
    }
    invalid = dict.fromkeys(
        ["", " ", "n/a", "1,234", "1e3", "1 2", "5\n", "\t5", "١٢", "-", None]
    )
    assert_maps(spark, "string", numbers.parse_count("x"), valid | boundary | invalid)


def test_parse_number_preserves_fractional_part(spark):
    cases = {" 12.5 ": 12.5, "-3": -3.0, "NaN": None, "Infinity": None, "1d": None}
    assert_maps(spark, "string", numbers.parse_number("x"), cases)


def test_blank_text_is_not_flagged_as_invalid_number(spark):
    cases = {
        None: False,
        "": False,
        "  ": False,
        "-1": False,
        "1,234": True,
        "\t": True,
    }
    assert_maps(spark, "string", numbers.is_invalid_number("x"), cases)


def test_percent_of_is_null_for_zero_or_null_denominator_and_does_not_overflow(spark):
    assert_maps(
        spark,
        "bigint",
        numbers.percent_of(F.lit(3), "x"),
        {200: 1.5, 0: None, None: None},
    )
    assert_maps(spark, "bigint", numbers.percent_of("x", "x"), {2**62: 100.0})


def test_row_sum_counts_nulls_as_zero(spark):
    df = make_df(spark, "a int, b int", [(1, 2), (None, 3), (None, None)])
    assert [row[0] for row in df.select(numbers.row_sum(["a", "b"])).collect()] == [
        3,
        3,
        0,
    ]


def test_as_flag_clamp_and_is_finite(spark):
    assert_maps(spark, "int", numbers.as_flag(F.col("x") > 1), {1: 0, 2: 1, None: 0})
    assert_maps(
        spark, "int", numbers.clamp(F.col("x"), 0, 5), {-1: 0, 3: 3, 9: 5, None: None}
    )
    finite_flags = evaluate(
        spark, "double", [1.0, -math.inf, math.nan], numbers.is_finite("x")
    )
    assert finite_flags == [True, False, False]


def test_bands_use_first_match_and_leave_gaps_unmatched(spark):
    ranges = [Band("low", high=10), Band("middle", 10, 20), Band("high", 21)]
    labels = {
        -5.0: "low",
        10.0: "low",
        20.0: "middle",
        20.5: None,
        99.0: "high",
        None: None,
    }
    assert_maps(spark, "double", bands.band_label("x", ranges), labels)
    assert_maps(
        spark, "double", bands.band_number("x", ranges, 9), {15.0: 2, 20.5: 9, None: 9}
    )


def test_unknown_codes_have_no_label(spark):
    assert_maps(
        spark,
        "int",
        bands.map_codes_to_labels("x", {1: "one"}),
        {1: "one", 2: None, None: None},
    )


def test_parse_local_time_ignores_time_zones(spark):
    cases = {
        "2017-07-05 00:12:00+03": datetime(2017, 7, 5, 0, 12),
        "2017-07-05 23:59:59-02:30": datetime(2017, 7, 5, 23, 59, 59),
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
    }
    assert_maps(spark, "string", dates.parse_local_time("x"), cases)


def test_parse_local_date_is_null_for_invalid_timestamps(spark):
    invalid = [
        "2023-02-29 10:00:00",
        "2023-01-01 24:00:00",
        "0000-01-01 00:00:00",
        "2023-01-01",
    ]
    invalid += ["2023-01-01 10:00:00Z", "2023-01-01 10:00:00\n", "2023-1-1 10:00:00"]
    invalid += ["\\N", "", None]
    cases = {"2024-02-29 00:00:00+14": date(2024, 2, 29), **dict.fromkeys(invalid)}
    assert_maps(spark, "string", dates.parse_local_date("x"), cases)


def test_format_year_month(spark):
    cases = {
        datetime(2023, 1, 1): "2023-01",
        datetime(2023, 12, 31, 23, 59): "2023-12",
        None: None,
    }
    assert_maps(spark, "timestamp_ntz", dates.format_year_month("x"), cases)


def test_tail_probabilities_match_closed_forms_including_extreme_values(spark):
    points = [0.0, 0.3, 4.0, 30.0, 1200.0, 1e12]
    chi_square = evaluate(
        spark, "double", points, distributions.chi_square_tail("x", F.lit(2))
    )
    assert chi_square == pytest.approx(
        [math.exp(-x / 2) for x in points], rel=1e-10, abs=0
    )
    normal = evaluate(
        spark, "double", points, distributions.two_sided_normal_tail(-F.col("x"))
    )
    assert normal == pytest.approx(
        [math.erfc(z / 2**0.5) for z in points], rel=1e-10, abs=0
    )


def test_tail_probability_is_null_without_statistic_or_degrees_of_freedom(spark):
    assert_maps(
        spark,
        "int",
        distributions.chi_square_tail(F.lit(1), "x"),
        {0: None, None: None},
    )
    assert_maps(spark, "double", distributions.two_sided_normal_tail("x"), {None: None})


@pytest.mark.parametrize(
    ("pairs", "count", "r"),
    [
        ([(1, 2), (2, 1), (3, 3), (None, 9), (9, None)], 3, 0.5),
        ([(0.1, y) for y in range(50)] + [(7, None)], 50, None),
        ([(1, 1)], 1, None),
        ([], 0, None),
    ],
)
def test_pearson_uses_complete_pairs_and_is_null_for_a_constant(spark, pairs, count, r):
    df = make_df(spark, "x double, y double", pairs).repartition(7)
    actual = df.agg(
        aggregates.pair_count("x", "y"), aggregates.pearson("x", "y")
    ).first()
    assert tuple(actual) == pytest.approx((count, r))


def test_parse_or_fail_error_includes_column_and_value(spark):
    assert_maps(
        spark, "string", columns.parse_or_fail("x", LongType()), {"3": 3, "": None}
    )
    with pytest.raises(SparkRuntimeException, match="x needs a bigint, not: 1.5"):
        evaluate(spark, "string", ["1.5"], columns.parse_or_fail("x", LongType()))


def test_array_literal_preserves_double_precision(spark):
    values = [0.1 + 0.2, -1e-300, 2.0**70, math.inf, -math.inf]
    assert evaluate(spark, "int", [1], columns.array_literal(values, "double")) == [
        values
    ]
