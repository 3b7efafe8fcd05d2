"""Additive models that predict a target as its mean plus one effect per categorical factor."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import or_zero, sum_or_zero
from tallyglass.operators.skew import Lookup
from tallyglass.session import cut_lineage

# The solver stores one matrix entry per pair of factor levels that co-occur within a level of the
# absorbed (high-cardinality) factor.
MAX_LEVEL_PAIRS = 5_000_000

# The solver converges when the residual norm falls to this fraction of the centred target's norm.
CONVERGENCE_TOLERANCE = 1e-13
MAX_STEPS_PER_LEVEL = 100

_TARGET = -1


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model: a ``baseline`` and one lookup per factor from level to ``effect``."""

    baseline: float
    effects: Sequence[Lookup]

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the prediction as ``output_col``. Null or unseen levels contribute zero."""
        df = df.withColumn(output_col, F.lit(self.baseline))
        for effect in self.effects:
            joined = effect.join_to(df, "left")
            df = joined.withColumn(
                output_col, F.col(output_col) + or_zero("effect")
            ).select(df.columns)
        return df


def fit_additive_model(
    df: DataFrame,
    target_col: str,
    absorbed_cols: Sequence[str],
    factor_cols: Sequence[str],
    *,
    shrinkage: float = 0.0,
    default: float = 0.0,
    max_level_pairs: int = MAX_LEVEL_PAIRS,
) -> AdditiveModel:
    """Fit the effects by least squares; the model lists the absorbed factor first.

    ``absorbed_cols`` together form one factor of any cardinality, such as a route. Each column in
    ``factor_cols`` is a separate, usually low-cardinality factor. ``shrinkage`` is a ridge penalty
    that shrinks an effect toward zero like adding that many average rows. For empty input, the
    baseline is ``default``.

    The input is scanned once and aggregated into one cell per combination of levels. Spark partials
    the absorbed factor out of the normal equations, and the remaining sparse system is solved by
    conjugate gradients; an error is raised if it exceeds ``max_level_pairs``. If the solution is
    not unique, the one returned minimises the sum of squared ``factor_cols`` effects over the rows.
    """
    grouped = df.dropna(subset=[target_col]).groupBy(*absorbed_cols, *factor_cols)
    cells = cut_lineage(
        grouped.agg(F.count("*").alias("_rows"), F.avg(target_col).alias("_mean"))
    )
    cell_total = F.col("_rows") * F.col("_mean")
    count, total = cells.agg(sum_or_zero("_rows"), F.sum(cell_total)).first()
    baseline = total / count if count else default
    cells = cells.withColumn("_residual", F.col("_mean") - baseline)
    cross_products = _normal_equations(cells, absorbed_cols, factor_cols, shrinkage)
    equations = cross_products.limit(max_level_pairs + 1).toArrow()
    if len(equations) > max_level_pairs:
        raise ValueError(
            f"The levels of {factor_cols} form more than {max_level_pairs} pairs"
        )
    solution = _solve_normal_equations(equations, shrinkage)

    def build_lookup(factor: int, column: str) -> Lookup:
        factor_solution = solution.filter(solution["factor"].to_numpy() == factor)
        level = F.col("level").cast(cells.schema[column].dataType).alias(column)
        effects_df = cells.sparkSession.createDataFrame(factor_solution).select(
            level, "effect"
        )
        return Lookup(effects_df, [column], size_in_bytes=factor_solution.nbytes)

    factor_effects = [
        build_lookup(factor, column) for factor, column in enumerate(factor_cols)
    ]
    residuals = _subtract_effects(cells, factor_effects)
    absorbed_effect = Lookup.of(
        _mean_residuals(residuals, absorbed_cols, shrinkage), absorbed_cols
    )
    return AdditiveModel(baseline, [absorbed_effect, *factor_effects])


def _subtract_effects(cells: DataFrame, effects: Sequence[Lookup]) -> DataFrame:
    predictions = AdditiveModel(0.0, effects).predict(cells, "_explained")
    return predictions.withColumn("_residual", F.col("_residual") - F.col("_explained"))


def _mean_residuals(
    cells: DataFrame, keys: Sequence[str], shrinkage: float
) -> DataFrame:
    """Estimate one factor's effects from residuals that already exclude all other factors."""
    effect = F.sum(F.col("_rows") * F.col("_residual")) / (F.sum("_rows") + shrinkage)
    return cells.dropna(subset=keys).groupBy(*keys).agg(effect.alias("effect"))


def _solve_normal_equations(equations: pa.Table, shrinkage: float) -> pa.Table:
    """Solve by preconditioned conjugate gradients, returning (factor, level, effect) per term."""
    terms = equations["left"].unique().sort()
    left, right = (
        pc.index_in(equations[side], terms).to_numpy() for side in ("left", "right")
    )
    net = equations["net"].to_numpy()
    gross = equations["gross"].to_numpy()
    term_parts = [term.partition(":") for term in terms.to_pylist()]
    factors = np.array([int(factor) for factor, _, _ in term_parts], int)
    is_level = factors != _TARGET

    def matvec(vector: np.ndarray) -> np.ndarray:
        return is_level * (
            np.bincount(left, net * vector[right], len(terms)) + shrinkage * vector
        )

    diagonal = np.bincount(left, gross * (left == right), len(terms))
    precond = np.where(is_level, diagonal + shrinkage, 1)
    effects = np.zeros(len(terms))
    residual = matvec(1.0 * ~is_level)
    direction, steps = residual / precond, 0
    while (
        norm_sq := residual @ (residual / precond)
    ) > CONVERGENCE_TOLERANCE**2 * diagonal[~is_level].sum():
        if (steps := steps + 1) > MAX_STEPS_PER_LEVEL * len(terms):
            raise ArithmeticError(f"The effects did not settle within {steps} steps")
        product = matvec(direction)
        step_size = norm_sq / (direction @ product)
        effects = effects + step_size * direction
        residual = residual - step_size * product
        direction = (
            residual / precond + residual @ (residual / precond) / norm_sq * direction
        )
    levels = pa.array([level for _, _, level in term_parts], pa.string())
    return pa.table({"factor": factors, "level": levels, "effect": effects})


def _normal_equations(
    cells: DataFrame,
    absorbed_cols: Sequence[str],
    factor_cols: Sequence[str],
    shrinkage: float,
) -> DataFrame:
    """Compute cross products of the factor levels and target, gross and net of the absorbed factor.

    Each cell is a sparse vector, as is the sum over each absorbed level. The equations are the
    outer products of the cells minus those of the sums (Frisch and Waugh, 1933). Terms are encoded
    as 'factor:level', and a vector has at most one entry per ``factor_cols`` level, plus one.
    """

    def build_entry(factor: int, level: Column, value: Column) -> Column:
        term = F.concat(F.lit(f"{factor}:"), level.cast("string"))
        return F.struct(term.alias("_term"), value.alias("_value"))

    entries = [
        build_entry(i, F.col(column), F.lit(1.0))
        for i, column in enumerate(factor_cols)
    ]
    entries.append(build_entry(_TARGET, F.lit(""), F.col("_residual")))
    vector = F.filter(F.array(*entries), lambda x: x["_term"].isNotNull())
    per_cell = cells.select(
        vector.alias("_vector"), F.col("_rows").cast("double").alias("_weight")
    )
    per_absorbed_level = (
        cells.dropna(subset=absorbed_cols)
        .select(*absorbed_cols, "_rows", F.inline(vector))
        .groupBy(*absorbed_cols, "_term")
        .agg(
            F.sum(F.col("_rows") * F.col("_value")).alias("_value"),
            F.sum("_rows").alias("_rows"),
        )
        .groupBy(*absorbed_cols)
        .agg(
            F.collect_list(F.struct("_term", "_value")).alias("_vector"),
            (-1 / (F.max("_rows") + shrinkage)).alias("_weight"),
        )
    )
    product = F.col("_weight") * F.col("_left_value") * F.col("_value")
    gross = sum_or_zero(F.when(F.col("_weight") > 0, product))
    return (
        per_cell.unionByName(per_absorbed_level.drop(*absorbed_cols))
        .select("*", F.inline("_vector").alias("left", "_left_value"))
        .select(
            "_weight",
            "left",
            "_left_value",
            F.inline("_vector").alias("right", "_value"),
        )
        .groupBy("left", "right")
        .agg(F.sum(product).alias("net"), gross.alias("gross"))
    )
