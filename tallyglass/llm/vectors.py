"""Quantise embeddings to integer vectors so that sums and products are exact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import is_finite

SCALE = 256


def quantise_embeddings(embeddings: DataFrame, scale: float = SCALE) -> DataFrame:
    """Quantise (vec_id, embedding) to (vec_id, codes), mapping component x to ``floor(scale * x)``.

    A row is dropped only if its vector is null or has a null or non-finite component. A code that
    overflows int64 fails the job. Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    overflow_error = F.raise_error(
        F.format_string("A code of vector %s outgrows 64 bits", "vec_id")
    )

    def quantise(component):
        scaled = component * scale
        in_range = (scaled >= -(2.0**63)) & (scaled < 2.0**63)
        return F.when(in_range, F.floor(scaled)).when(
            is_finite(component), overflow_error
        )

    valid_df = embeddings.filter(F.forall(vector, is_finite))
    return valid_df.select(
        F.col("vec_id").cast("long"), F.transform(vector, quantise).alias("codes")
    )
