"""Count matches and build similarity edges among small sets, without pairwise comparisons.

Two sets match if they share at least ``k`` items, where ``k`` depends on their sizes. Each set is
exploded into its sufficiently large subsets, and Spark counts the sets containing each subset. A
match that shares more than ``k`` items appears under many subsets, so inclusion-exclusion is used
to count it exactly once::

    matches = sum over j >= k of (-1) ** (j - k) * comb(j - 1, k - 1) * support of j-item subsets

If a subset is enough for two sets to match, both also match the smallest set containing it. One
edge to that set therefore gives the same connected components as all pairs would. The work per set
depends only on its size, regardless of how many sets are similar to it.

The input is equivalence classes (block, class_id, weight, size, shared). Each represents ``weight``
rows of ``size`` items. ``shared`` holds the items that can match, ordered consistently within the
block.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.skew import salted_join
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.tables import IterationStager

# Subsets are compared as full strings. The hash comes first so most sort comparisons stop there.
_SUBSET_KEYS = ["hash", "block", "subset"]


def meets_jaccard_threshold(
    overlap: Column, union: Column, threshold: Fraction
) -> Column:
    """Check whether ``overlap / union >= threshold``, using exact integer arithmetic."""
    return (
        overlap.cast("long") * threshold.denominator
        >= union.cast("long") * threshold.numerator
    )


def subset_count(threshold: Fraction) -> Column:
    """Count the subsets a class would generate, as a double since the count grows exponentially."""
    length = F.size("shared")

    def add_binomial_term(acc: Column, n_omitted: Column) -> Column:
        return 1 + acc * (length - n_omitted) / (n_omitted + 1)

    return F.aggregate(
        F.sequence(_max_missing_items(threshold), F.lit(0)),
        F.lit(0.0),
        add_binomial_term,
    )


def links_by_subsets(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return (class_id, partner, weight) rows summarising all matches among the given classes.

    A class's weights, which can be negative, sum to the total weight of the other classes it
    matches. Each non-null ``partner`` is one of those classes, and these edges preserve all
    connected components. The result is staged in the shared folder.
    """
    stager = IterationStager()
    partitioned = classes.repartition(
        get_shuffle_partitions(classes.sparkSession), "class_id"
    )
    exploded = partitioned.withColumn("kept", F.explode(_enumerate_subsets(threshold)))
    subset_cols = F.to_json("kept").alias("subset"), F.size("kept").alias("overlap")
    subsets = stager.stage(
        exploded.select("block", "class_id", "weight", "size", *subset_cols)
    )
    subsets = subsets.withColumn("hash", F.xxhash64("block", "subset"))

    stats = F.struct(
        "size", F.min("class_id").alias("id"), F.sum("weight").alias("weight")
    )
    by_size = subsets.groupBy(*_SUBSET_KEYS, "size").agg(
        stats.alias("tally"), F.count("*").alias("n")
    )
    aggs = F.sort_array(F.collect_list("tally")).alias("holders"), F.sum("n").alias("n")
    joined = salted_join(
        subsets, by_size.groupBy(_SUBSET_KEYS).agg(*aggs).filter("n > 1"), _SUBSET_KEYS
    )

    size = F.col("size")
    overlap = F.col("overlap")
    smallest = F.col("holders")[0]

    def add_matches(acc: Column, size_group: Column) -> Column:
        required = _ceil_fraction_of(
            size + size_group.size, threshold / (1 + threshold)
        )
        self_weight = F.when(size_group.size == size, F.col("weight")).otherwise(0)
        return acc + _inclusion_exclusion_coefficient(overlap, required) * (
            size_group.weight - self_weight
        )

    is_match = meets_jaccard_threshold(
        overlap, size + smallest.size - overlap, threshold
    )
    partner = F.when(is_match & (smallest.id != F.col("class_id")), smallest.id).alias(
        "partner"
    )
    weight = F.sum(F.aggregate("holders", F.lit(0).cast("long"), add_matches)).alias(
        "weight"
    )
    return stager.stage(joined.groupBy("class_id", partner).agg(weight))


def _ceil_fraction_of(value: Column, fraction: Fraction) -> Column:
    scaled = value.cast("long") * fraction.numerator + (fraction.denominator - 1)
    return F.call_function("div", scaled, F.lit(fraction.denominator)).cast("int")


def _max_missing_items(threshold: Fraction) -> Column:
    """Return the maximum number of a class's shared items that a matching set may lack."""
    return F.size("shared") - _ceil_fraction_of(F.col("size"), threshold)


def _enumerate_subsets(threshold: Fraction) -> Column:
    """Build, item by item, all subsets of ``shared`` that omit at most the allowed item count."""
    shared = F.col("shared")
    max_missing = _max_missing_items(threshold)

    def extend(subsets: Column, position: Column) -> Column:
        with_item = F.transform(
            subsets, lambda s: F.concat(s, F.slice(shared, position, 1))
        )
        return F.concat(
            with_item, F.filter(subsets, lambda s: position - F.size(s) <= max_missing)
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(shared)), F.array(F.slice(shared, 1, 0)), extend
    )


def _inclusion_exclusion_coefficient(overlap: Column, required: Column) -> Column:
    """Compute ``(-1) ** (overlap - required) * comb(overlap - 1, required - 1)`` by recurrence."""

    def step(acc: Column, j: Column) -> Column:
        return F.call_function("div", acc * (1 - j), j - required)

    coefficient = F.aggregate(
        F.sequence(required + 1, overlap), F.lit(1).cast("long"), step
    )
    return (
        F.when(overlap > required, coefficient)
        .when(overlap == required, 1)
        .otherwise(0)
    )
