"""Binning numeric values into labelled ranges."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column


@dataclass(frozen=True)
class Band:
    """A labelled range with inclusive bounds. A bound of ``None`` leaves that side unbounded."""

    label: str
    low: float | None = None
    high: float | None = None

    def contains(self, value: Column) -> Column:
        """Return whether the value falls within this band."""
        in_range = value.isNotNull()
        if self.low is not None:
            in_range &= value >= self.low
        if self.high is not None:
            in_range &= value <= self.high
        return in_range


def band_label(value: ColumnOrName, bands: Sequence[Band]) -> Column:
    """Return the label of the first band containing the value, or null if none matches."""
    value = as_column(value)
    return F.coalesce(*(F.when(band.contains(value), band.label) for band in bands))


def band_number(
    value: ColumnOrName, bands: Sequence[Band], default: int | None = None
) -> Column:
    """Return the 1-based index of the first band containing the value, or ``default``."""
    value = as_column(value)
    matches = (
        F.when(band.contains(value), number)
        for number, band in enumerate(bands, start=1)
    )
    return F.coalesce(*matches, F.lit(default))


def map_codes_to_labels(code: ColumnOrName, labels: Mapping[object, str]) -> Column:
    """Map codes to labels, returning null for unmapped codes."""
    code = as_column(code)
    return F.coalesce(*(F.when(code == key, label) for key, label in labels.items()))
