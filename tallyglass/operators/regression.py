"""Ordinary least squares from means and covariances computed in a single pass.

MLlib's solver silently picks one of many equally good fits when features are collinear. Since
analysts interpret the coefficients, this module returns no coefficients in that case.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.aggregates import varies

# Features count as collinear when their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-11


@dataclass(frozen=True)
class LinearFit:
    """A linear regression result. All fields but ``row_count`` are ``None`` if it is not unique."""

    row_count: int
    intercept: float | None
    coefficients: dict[str, float | None]
    r_squared: float | None


def fit_least_squares(df: DataFrame, features: Sequence[str], target: str) -> LinearFit:
    """Regress ``target`` on ``features`` with an intercept, dropping rows with missing values."""
    columns = [*features, target]
    upper_indices = np.triu_indices(len(columns))
    count, means, has_variance, upper_covariances = (
        df.dropna(subset=columns)
        .agg(
            F.count("*"),
            F.array(*map(F.avg, columns)),
            F.array(*map(varies, columns)),
            F.array(
                *(F.covar_pop(columns[i], columns[j]) for i, j in zip(*upper_indices))
            ),
        )
        .first()
    )
    no_fit = LinearFit(count, None, dict.fromkeys(features), None)
    if count <= len(features) or not all(has_variance[:-1]):
        return no_fit

    covariance = np.empty((len(columns), len(columns)))
    covariance[upper_indices] = covariance.T[upper_indices] = upper_covariances
    cov_xy = covariance[:-1, -1]
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < COLLINEARITY_TOLERANCE:
        return no_fit

    slopes = np.linalg.solve(correlation, cov_xy / stddevs) / stddevs
    intercept = float(means[-1] - slopes @ means[:-1])
    r_squared = (
        min(float(slopes @ cov_xy / covariance[-1, -1]), 1.0)
        if has_variance[-1]
        else None
    )
    return LinearFit(count, intercept, dict(zip(features, slopes.tolist())), r_squared)
