"""Text normalisation and tokenisation for matching user-entered names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column

# Part of the ICU library that ships with Spark.
NORMALIZER_CLASS = "com.ibm.icu.text.Normalizer"

WORD_PATTERN = r"[\p{L}\p{Nd}]+"


def normalize_text(text: ColumnOrName) -> Column:
    """Convert text to Unicode NFC and then to lowercase, preserving nulls."""
    text = as_column(text)
    nfc_text = F.reflect(F.lit(NORMALIZER_CLASS), F.lit("compose"), text, F.lit(False))
    return F.lower(
        F.when(F.octet_length(text) > F.length(text), nfc_text).otherwise(text)
    )


def words(text: ColumnOrName) -> Column:
    """Extract words as maximal sequences of Unicode letters and decimal digits."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
