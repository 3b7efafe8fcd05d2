"""Tail probabilities, computed by the Commons Math library that ships with Spark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyglass.functions.columns import ColumnOrName, as_column

GAMMA_CLASS = "org.apache.commons.math3.special.Gamma"
BETA_CLASS = "org.apache.commons.math3.special.Beta"


def chi_square_tail(statistic: ColumnOrName, dof: ColumnOrName) -> Column:
    """Return the chi-square upper-tail probability, or null if ``dof`` is not positive."""
    statistic = as_column(statistic).cast("double")
    dof = as_column(dof).cast("double")
    upper_gamma = F.reflect(
        F.lit(GAMMA_CLASS), F.lit("regularizedGammaQ"), dof / 2, statistic / 2
    )
    return F.when((dof > 0) & (statistic >= 0), upper_gamma.cast("double"))


def two_sided_normal_tail(z: ColumnOrName) -> Column:
    """Return the two-sided p-value for a z-score."""
    return chi_square_tail(F.pow(z, 2), F.lit(1))


def binomial_lower_tail(
    successes: ColumnOrName, trials: ColumnOrName, success_prob: float
) -> Column:
    """Return the exact binomial CDF, ``P(X <= successes)``."""
    successes = as_column(successes).cast("double")
    trials = as_column(trials).cast("double")
    beta_args = F.lit(1.0 - success_prob), trials - successes, successes + 1
    lower_beta = F.reflect(
        F.lit(BETA_CLASS), F.lit("regularizedBeta"), *beta_args
    ).cast("double")
    return F.when(successes >= trials, 1.0).when(successes < trials, lower_beta)
