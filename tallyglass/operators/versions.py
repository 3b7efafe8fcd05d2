"""Deduplicate versioned records, keeping the latest version per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version per key. Its nulls are not filled from older rows.

    Using an aggregate instead of a window means each task shuffles only one row per key.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *version_cols)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*version_cols, *value_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(df.columns)
