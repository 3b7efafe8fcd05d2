"""Pearson and Spearman correlations between multiple features and one target."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.aggregates import pair_count, pearson
from tallyglass.functions.columns import unpivot_columns
from tallyglass.functions.numbers import clamp
from tallyglass.operators.ranking import centred_rank, with_ranks
from tallyglass.operators.skew import Lookup


def correlations(
    df: DataFrame, features: Mapping[str, str], target_col: str
) -> DataFrame:
    """Compute Pearson's r between each feature and ``target_col`` over pairwise-complete rows.

    Returns one row per feature label: ``feature``, ``pair_count`` and ``correlation``.
    """
    agg_exprs = {
        label: _correlation_struct(
            pair_count(column, target_col), pearson(column, target_col)
        )
        for label, column in features.items()
    }
    return _aggregate_and_unpivot(df, agg_exprs)


def rank_correlations(
    df: DataFrame, features: Mapping[str, str], target_col: str
) -> DataFrame:
    """Compute Spearman's rho: :func:`correlations` on average ranks within pairwise-complete rows.

    Only distinct values are ranked; the ranks are then joined back to the rows.
    """
    pairs = df.select(
        F.posexplode(F.array(*features.values())).alias("feature", "x"),
        F.col(target_col).alias("y"),
    ).dropna()
    value_counts = (
        pairs.select(
            "feature", unpivot_columns({False: "x", True: "y"}, "is_target", "value")
        )
        .groupBy("feature", "is_target", "value")
        .count()
    )
    ranked = with_ranks(
        value_counts, "value", by=["feature", "is_target"], weight="count"
    )
    join_keys = ["feature", "is_target", "value"]
    ranks = Lookup.of(
        ranked.select(*join_keys, centred_rank().alias("centred")), join_keys
    )

    def join_rank(pairs_df: DataFrame, axis: str) -> DataFrame:
        key = {"is_target": F.lit(axis == "y"), "value": F.col(axis)}
        joined = ranks.join_to(
            pairs_df.withColumns(key), skew_source=pairs.withColumns(key)
        )
        return joined.withColumnRenamed("centred", f"{axis}_rank")

    def build_spearman_agg(index: int) -> Column:
        is_feature = F.col("feature") == index
        x = F.when(is_feature, F.col("x_rank"))
        y = F.when(is_feature, F.col("y_rank"))
        rho = F.try_divide(F.sum(x * y), F.sqrt(F.sum(x * x)) * F.sqrt(F.sum(y * y)))
        return _correlation_struct(F.count_if(is_feature), clamp(rho, -1.0, 1.0))

    agg_exprs = {
        label: build_spearman_agg(index) for index, label in enumerate(features)
    }
    return _aggregate_and_unpivot(join_rank(join_rank(pairs, "x"), "y"), agg_exprs)


def _correlation_struct(count: Column, correlation: Column) -> Column:
    return F.struct(count.alias("pair_count"), correlation.alias("correlation"))


def _aggregate_and_unpivot(df: DataFrame, agg_exprs: Mapping[str, Column]) -> DataFrame:
    """Aggregate globally and then unpivot, so even empty input yields one row per feature."""
    return df.agg(unpivot_columns(agg_exprs, "feature", "result")).select(
        "feature", "result.*"
    )
