"""Local date and time expressions, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column

# 'YYYY-MM-DD HH:MM:SS' with an optional UTC offset of the form +HH or +HH:MM. Year 0 is rejected.
TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d([+-]\d\d(:\d\d)?)?\z"
)


def parse_local_time(text: ColumnOrName) -> Column:
    """Parse a local timestamp, ignoring its UTC offset. Malformed or invalid input returns null."""
    return _extract_timestamp_prefix(text, "YYYY-MM-DD HH:MM:SS").try_cast(
        "timestamp_ntz"
    )


def parse_local_date(text: ColumnOrName) -> Column:
    """Return the date part of :func:`parse_local_time`."""
    return _extract_timestamp_prefix(text, "YYYY-MM-DD").try_cast("date")


def parse_offset_minutes(text: ColumnOrName) -> Column:
    """Return the UTC offset in minutes, or null if it is missing or the timestamp is invalid."""
    offset = F.substring(text, len("YYYY-MM-DD HH:MM:SS") + 1, len("+HH:MM"))
    hours, minutes = (F.substring(offset, start, 2).try_cast("int") for start in (2, 5))
    abs_minutes = 60 * hours + F.coalesce(minutes, F.lit(0))
    signed_minutes = F.when(offset.startswith("-"), -abs_minutes).otherwise(abs_minutes)
    return F.when(parse_local_time(text).isNotNull(), signed_minutes)


def start_of_day_literal(day: date) -> Column:
    """Return the start of a day as a literal, which allows Parquet predicate pushdown."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as 'YYYY-MM'."""
    return F.substring_index(as_column(timestamp).cast("date").cast("string"), "-", 2)


def _extract_timestamp_prefix(text: ColumnOrName, template: str) -> Column:
    return F.when(
        as_column(text).rlike(TIMESTAMP_PATTERN), F.substring(text, 1, len(template))
    )
