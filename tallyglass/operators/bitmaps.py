"""Exact distinct counts of integer ids, using bitmaps that can be stored and merged.

A bitmap is a table of 64-bit words: ``word`` indexes a range of 64 ids, and ``bits`` has one bit
per id. Bitmaps merge with a bitwise OR, which is order-independent and idempotent. Dense ids take a
quarter of a byte each and sparse ids at most one row, whereas Spark's built-in bitmap functions
would use 4 kB per sparse id. A large bitmap spans many rows, so it is partitioned like any other
table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.numbers import sum_or_zero

WORD_BITS = 6


def to_bitmaps(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Build a bitmap of the non-null ids in each ``keys`` group, as (word, bits) rows."""
    id_value = F.col(id_col).cast("long")
    bit_position = id_value.bitwiseAND(2**WORD_BITS - 1).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_position)
    id_masks = df.select(
        *keys, F.shiftright(id_value, WORD_BITS).alias("word"), mask.alias("bits")
    )
    return merge_bitmaps(id_masks.dropna(subset="word"), keys)


def merge_bitmaps(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the bitmaps in each ``keys`` group with a bitwise OR."""
    return bitmaps.groupBy(*keys, "word").agg(F.bit_or("bits").alias("bits"))


def count_members(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the distinct ids in each ``keys`` group as ``members``."""
    member_count = sum_or_zero(F.bit_count("bits")).alias("members")
    return merge_bitmaps(bitmaps, keys).groupBy(*keys).agg(member_count)


def compute_retention(
    bitmaps: DataFrame, keys: Sequence[str], period_col: str
) -> DataFrame:
    """Count active, returning and cumulative distinct ids per period.

    The counts are ``members``, ``returning`` (seen in any earlier period) and ``to_date``. In both
    windows, a partition holds one row per period regardless of the number of members.
    """
    word_window = Window.partitionBy(*keys, "word").orderBy(period_col)
    prior_bits = F.bit_or("bits").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_members = F.sum(F.col("members") - F.col("returning"))
    return (
        merge_bitmaps(bitmaps.repartition(*keys, "word"), [*keys, period_col])
        .withColumn("again", F.col("bits").bitwiseAND(prior_bits))
        .groupBy(*keys, period_col)
        .agg(
            F.sum(F.bit_count("bits")).alias("members"),
            sum_or_zero(F.bit_count("again")).alias("returning"),
        )
        .withColumn(
            "to_date", new_members.over(Window.partitionBy(*keys).orderBy(period_col))
        )
    )
