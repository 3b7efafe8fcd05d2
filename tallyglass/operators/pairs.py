"""Generate or count pairs of rows that share a key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.aggregates import varies
from tallyglass.functions.numbers import row_sum, sum_or_zero
from tallyglass.operators.running import RunningSum, with_running_sums
from tallyglass.operators.skew import Lookup
from tallyglass.session import get_shuffle_partitions

BLOCK_ROWS = 512
DIGIT_BITS = 3


def pairs_by_key(rows: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Self-join distinct rows on non-null ``keys``, returning ``first`` and ``second`` structs.

    ``first`` has the smaller ``id_col``. A key with k rows produces k(k - 1)/2 result rows, so this
    suits nearly unique keys; to summarise pairs, count them as :func:`concordance` does. Hot keys
    are split into blocks, and each pair of blocks is joined separately to spread the work across
    tasks.
    """
    non_null = rows.dropna(subset=keys)
    n_blocks = F.ceil(F.approx_count_distinct(id_col, rsd=0.25) / BLOCK_ROWS).alias(
        "_blocks"
    )
    key_stats = non_null.groupBy(*keys).agg(
        n_blocks, varies(id_col).alias("_has_pairs")
    )
    non_key_cols = [name for name in rows.columns if name not in keys]
    replicated = (
        Lookup.of(key_stats.filter("_has_pairs").drop("_has_pairs"), keys)
        .join_to(non_null)
        .distinct()
        .withColumn("_own", F.pmod(F.xxhash64(id_col), F.col("_blocks")))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    join_keys = [*keys, "_first_block", "_second_block"]

    def build_join_side(name: str, first_block: str, second_block: str) -> DataFrame:
        # Fix the partition count, or Spark would use too few tasks based on the small join input.
        return replicated.select(
            *keys,
            F.col(first_block).alias("_first_block"),
            F.col(second_block).alias("_second_block"),
            F.struct(*non_key_cols).alias(name),
        ).repartition(get_shuffle_partitions(rows.sparkSession), *join_keys)

    return (
        build_join_side("first", "_own", "_other")
        .join(build_join_side("second", "_other", "_own"), join_keys)
        .filter(F.col("first")[id_col] < F.col("second")[id_col])
        .select(*keys, "first", "second")
    )


def concordance(rows: DataFrame, by: Sequence[str], x: str, y: str) -> DataFrame:
    """Count each group's ``concordant`` and ``discordant`` pairs without materializing them.

    In a concordant pair the row with the larger ``x`` has the larger ``y``; ties count as neither.
    Also returns ``row_count``, the number of rows where both are non-null. ``x`` must be an integer
    column.

    With ``x`` in base 8, two rows are ordered by their first differing digit. For each digit
    position, rows are grouped by their higher digits and sorted by ``y``, with a running count of
    each digit. A row is concordant with preceding rows that have a smaller digit and discordant
    with those that have a larger one. The cost is the row count times the number of positions.
    """
    non_null = rows.select(*by, x, y).dropna(subset=[x, y])
    min_x, max_x = (value or 0 for value in non_null.agg(F.min(x), F.max(x)).first())
    shifts = range(0, max((max_x - min_x).bit_length(), 1), DIGIT_BITS)
    digits = range(2**DIGIT_BITS)

    prefixes = F.array(*(F.shiftright(F.col(x) - min_x, shift) for shift in shifts))
    digit = F.col("_leading") % len(digits)
    digit_counts = (
        non_null.select(*by, y, F.posexplode(prefixes).alias("_place", "_leading"))
        .groupBy(
            *by, "_place", F.shiftright("_leading", DIGIT_BITS).alias("_higher"), y
        )
        .agg(*(F.count_if(digit == d).alias(f"_digit_{d}") for d in digits))
    )
    counts = [
        RunningSum(f"_seen_{d}", F.col(f"_digit_{d}"), len(by) + 2) for d in digits
    ]

    def count_pairs(concordant: bool) -> Column:
        products = (
            counts[current].amount * F.col(counts[preceding].before)
            for current in digits
            for preceding in (digits[:current] if concordant else digits[current + 1 :])
        )
        return sum_or_zero(row_sum(products))

    row_count = F.when(F.col("_place") == 0, row_sum(count.amount for count in counts))
    return (
        with_running_sums(digit_counts, [*by, "_place", "_higher", y], counts)
        .groupBy(*by)
        .agg(
            sum_or_zero(row_count).alias("row_count"),
            count_pairs(concordant=True).alias("concordant"),
            count_pairs(concordant=False).alias("discordant"),
        )
    )
