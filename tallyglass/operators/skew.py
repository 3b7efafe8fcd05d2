"""Skew-resistant joins, sorts and duplicate detection that spread hot keys across tasks."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName
from tallyglass.functions.numbers import row_sum, sum_or_zero
from tallyglass.session import cut_lineage, run_concurrently, get_shuffle_partitions

BROADCAST_BYTES = 64 * 1024 * 1024
MAX_SALTS = 8192

# Hot keys are detected from a sample, and must occur in it often enough to rule out sampling noise.
MAX_HOT_KEYS = 1000
SAMPLED_SHARE = 0.01
MIN_SIGHTINGS = 5

_SALT = "_salt"


def salted_sort(rows: DataFrame, *keys: ColumnOrName | int) -> DataFrame:
    """Sort by ``keys``, which may be one-based column ordinals. The order of ties is unspecified.

    A plain sort sends all tied rows to one task. Using the input partition ID as a tiebreaker lets
    Spark split them across partitions, and is deterministic across task retries.
    """
    return rows.orderBy(*keys, F.spark_partition_id())


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    skew_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` with few rows per key.

    One pass detects the hot keys. Their rows are salted across tasks and only their ``table`` rows
    are replicated; other keys join as usual. Detection reads ``skew_source`` if given, which avoids
    computing ``rows`` twice when a base table has the same keys. The choice of hot keys affects
    only load balancing, never the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the copies that salting makes")
    hot = _hot_key_condition(rows if skew_source is None else skew_source, keys)
    return (
        _assign_salt(rows, hot, _SALT)
        .join(_replicate_across_salts(table, hot, _SALT), [*keys, _SALT], how)
        .drop(_SALT)
    )


def salted_pair_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner-join like :func:`salted_join`, allowing hot keys on either or both sides."""
    detect_hot_keys = partial(_hot_key_condition, keys=keys)
    left_hot, right_hot = run_concurrently(
        left.sparkSession, detect_hot_keys, [left, right]
    )
    salt_cols = left_salt, right_salt = "_left_salt", "_right_salt"
    left = _replicate_across_salts(
        _assign_salt(left, left_hot, left_salt), right_hot, right_salt
    )
    right = _replicate_across_salts(
        _assign_salt(right, right_hot, right_salt), left_hot, left_salt
    )
    return left.join(right, [*keys, *salt_cols]).drop(*salt_cols)


@dataclass(frozen=True)
class Lookup:
    """A materialised lookup table with one row per key, and a size estimate for planning joins."""

    table: DataFrame
    keys: Sequence[str]
    size_in_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialise ``table`` and estimate its size. Columns must be numeric, date or string."""
        materialised = cut_lineage(table)
        string_sizes = [
            F.octet_length(name)
            for name, dtype in materialised.dtypes
            if dtype == "string"
        ]
        row_size = row_sum(
            [F.lit(8 * (len(materialised.columns) + 1)).cast("bigint"), *string_sizes]
        )
        return cls(
            materialised, keys, materialised.agg(sum_or_zero(row_size)).first()[0]
        )

    def join_to(
        self,
        rows: DataFrame,
        how: str = "inner",
        *,
        skew_source: DataFrame | None = None,
    ) -> DataFrame:
        """Join the lookup to ``rows``, using a broadcast join if it is small, else a salted one."""
        if self.size_in_bytes <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self.table), list(self.keys), how)
        return salted_join(rows, self.table, self.keys, how, skew_source=skew_source)


def surplus_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the duplicates: all but the first row per key, ordered by the remaining columns.

    Rows are ranked in two stages to avoid skew: first within each salt bucket of a key, then across
    the top-ranked rows of those buckets.
    """
    sort_order = [F.asc_nulls_last(name) for name in rows.columns]
    salt_window = Window.partitionBy(*keys, _SALT).orderBy(*sort_order)
    final_window = Window.partitionBy(*keys, "_lost_in").orderBy(*sort_order)
    return (
        _assign_salt(rows, F.lit(True), _SALT)
        .withColumn(
            "_lost_in", F.when(F.row_number().over(salt_window) > 1, F.col(_SALT))
        )
        .withColumn("_place", F.row_number().over(final_window))
        .filter(F.col("_lost_in").isNotNull() | (F.col("_place") > 1))
        .select(rows.columns)
    )


def _salt_count(rows: DataFrame) -> int:
    return min(4 * get_shuffle_partitions(rows.sparkSession), MAX_SALTS)


def _hot_key_condition(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate for keys, null included, that would fill a quarter of an average partition.

    It compares hashes, so it works for any key type and any table that has the key columns.
    """
    typed_keys = (
        F.col(key).try_cast(rows.schema.toNullable()[key].dataType) for key in keys
    )
    key_hash = F.xxhash64(*typed_keys)
    sample_rollup = (
        rows.select(key_hash.alias("key")).sample(SAMPLED_SHARE, seed=0).rollup("key")
    )
    top_counts = dict(
        sample_rollup.count().orderBy(F.desc("count"), "key").take(MAX_HOT_KEYS + 1)
    )
    num_salts = _salt_count(rows)
    min_count = max(
        top_counts.pop(None, 0) / num_salts, SAMPLED_SHARE * num_salts, MIN_SIGHTINGS
    )
    return key_hash.isin(
        [key for key, count in top_counts.items() if count >= min_count]
    )


def _assign_salt(rows: DataFrame, hot: Column, name: str) -> DataFrame:
    """Salt hot-key rows. Hashing the partition ID spreads even duplicates, and is retry-safe."""
    salt = F.pmod(
        F.hash(*rows.columns, F.spark_partition_id()), F.lit(_salt_count(rows))
    )
    return rows.withColumn(name, F.when(hot, salt).otherwise(0))


def _replicate_across_salts(rows: DataFrame, hot: Column, name: str) -> DataFrame:
    """Replicate each hot-key row once per salt value."""
    max_salt = F.when(hot, _salt_count(rows) - 1).otherwise(0)
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), max_salt)))
