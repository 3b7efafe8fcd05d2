"""Deterministic, bounded-size sampling for model fitting and work partitioning."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_HASH_BUCKETS = 2**40


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows, returning all of them if they fit within the limit.

    Rows are selected by a hash of ``key``, so the sample is independent of retries and
    partitioning, and samples of two tables with the same keys overlap as much as possible.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS))
    fraction = 2 * max_rows / max(df.agg(F.approx_count_distinct(key)).first()[0], 1)
    return (
        df.filter(bucket < fraction * _HASH_BUCKETS)
        .distinct()
        .orderBy(bucket, *df.columns)
        .limit(max_rows)
    )
