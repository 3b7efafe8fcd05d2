"""Test bitmap distinct counts against Python sets."""

import random

from pyspark.sql import functions as F

from tallyglass.operators.bitmaps import count_members, compute_retention, to_bitmaps
from tests.comparison import assert_rows
from tests.frames import make_df

IDS = [-(2**63), -(2**63) + 63, *range(-70, 70), 2**32, 2**32 + 64, 2**63 - 1, None]


def make_visits(spark):
    rng = random.Random(0)
    rows = [tuple(map(rng.choice, (["a", None], range(5), IDS))) for _ in range(999)]
    return rows, make_df(spark, "route string, month int, id long", rows)


def test_overlapping_bitmaps_merge_into_exact_distinct_counts(spark):
    _, visits_df = make_visits(spark)
    monthly_df = to_bitmaps(visits_df, ["route", "month"], "id")
    expected = visits_df.groupBy("route").agg(F.count_distinct("id")).collect()
    assert_rows(count_members(monthly_df.union(monthly_df), ["route"]), expected)


def test_retention_matches_set_operations_with_duplicate_month(spark):
    rows, visits_df = make_visits(spark)

    def reference_retention(route, month):
        visits = [row[1:] for row in rows if row[0] == route and row[2] is not None]
        current = {n for m, n in visits if m == month}
        earlier = {n for m, n in visits if m < month}
        return (
            route,
            month,
            len(current),
            len(current & earlier),
            len(current | earlier),
        )

    monthly_df = to_bitmaps(visits_df, ["route", "month"], "id")
    actual_df = compute_retention(
        monthly_df.union(monthly_df.filter("month = 2")), ["route"], "month"
    )
    assert_rows(
        actual_df, [reference_retention(*key) for key in {row[:2] for row in rows}]
    )


def test_dense_ids_are_packed_64_per_row(spark):
    assert to_bitmaps(spark.range(-640, 640), [], "id").count() == 20
