"""Cluster rows by the Jaccard similarity of their item sets, with one output row per input row.

Links are counted and traversed without materialising the row pairs:

1. Rows with identical sets are deduplicated into one weighted set.
2. An item unique to one set cannot match, and counts only towards that set's size. Sets that differ
   only in such items, such as 'take 1' to 'take 9999' of one title, form an equivalence *class*.
3. Classes are compared by a prefix-filtered join (Xiao, Wang, Lin and Yu, WWW 2008). With items in
   ascending frequency order, sufficiently similar sets share a prefix item, so a frequent item
   generates candidate pairs only for sets with few other items. There are no false negatives.
4. Among *crowded* classes (those with hot prefix items), such as every take of every performance of
   one song, even that would be quadratic. They are not compared pairwise: ``overlaps`` counts their
   links by enumerating subsets.
5. The links between classes are merged into connected components.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import or_zero
from tallyglass.operators.components import connected_components
from tallyglass.operators.overlaps import (
    links_by_subsets,
    meets_jaccard_threshold,
    subset_count,
)
from tallyglass.operators.skew import salted_join
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.tables import IterationStager, stage

# Classes that share an item are compared in blocks of about this many per join side.
BLOCK_CLASSES = 512

# Approximate cost of enumerating one subset, in pairwise comparisons.
SUBSET_COST = 32

# A class's subsets must fit in one row. At a threshold of 2/3, any set of up to 16 items fits.
MAX_SUBSET_ITEMS = 2**17

_CLASS = ["block", "shared", "size"]
_ITEM = ["block", "item"]


def similar_set_groups(
    rows: DataFrame, id_col: str, block: str, items_col: str, threshold: Fraction
) -> DataFrame:
    """Add ``link_count`` and ``group_id`` to rows that have a unique integer ``id_col``.

    Two rows with the same blocking key ``block`` are linked if the Jaccard similarity of their
    ``items_col`` arrays, treated as sets, is at least ``threshold``. Rows with a null block or no
    items have no links. The group ID is the smallest ID in the row's connected component. ``rows``
    is scanned several times.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    item_set = F.sort_array(F.array_distinct(F.array_compact(items_col)))
    keyed = rows.select(F.struct("*"), id_col, block, item_set)
    keyed = keyed.toDF("row", "id", "block", "items")
    linkable = keyed.filter(F.col("block").isNotNull() & (F.size("items") > 0))
    aggs = F.min("id").alias("set_id"), F.count("*").alias("copies")
    stager = IterationStager()
    sets = stager.stage(linkable.groupBy("block", "items").agg(*aggs))
    sets = stager.stage(_with_shared_items(sets))

    can_link = meets_jaccard_threshold(F.size("shared"), F.col("size"), threshold)
    aggs = F.min("set_id").alias("class_id"), F.sum("copies").alias("weight")
    classes = _with_link_groups(
        stage(sets.filter(can_link).groupBy(_CLASS).agg(*aggs)), threshold
    )

    intra_class_links = (
        F.when(F.col("is_clique"), F.col("weight")).otherwise(F.col("copies")) - 1
    )
    set_groups = salted_join(sets, classes, _CLASS, "left").select(
        "block",
        "items",
        (intra_class_links + or_zero("neighbours")).alias("link_count"),
        F.coalesce("group_id", "set_id").alias("group_id"),
    )
    return salted_join(
        keyed, set_groups.filter("link_count > 0"), ["block", "items"], "left"
    ).select(
        "row.*",
        or_zero("link_count").alias("link_count"),
        F.coalesce("group_id", "id").alias("group_id"),
    )


def _with_shared_items(sets: DataFrame) -> DataFrame:
    """Add each set's ``size`` and its ``shared`` items (those also in other sets), rarest first."""
    set_items = sets.select("set_id", "block", F.explode("items").alias("item"))
    item_counts = set_items.groupBy(_ITEM).count().filter(F.col("count") > 1)
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "item")))["item"]
    with_counts = salted_join(set_items, item_counts, _ITEM)
    shared = with_counts.groupBy("set_id").agg(rarest_first.alias("shared"))
    return sets.join(shared, "set_id", "left").withColumn("size", F.size("items"))


def _with_link_groups(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Add ``is_clique``, ``neighbours`` (total neighbour weight) and ``group_id`` to each class.

    If a class is not a clique and has no neighbours, its sets are unlinked and its group is null.
    """
    links = _find_links(classes, threshold)
    neighbour_weights = links.groupBy("class_id").agg(
        F.sum("weight").alias("neighbours")
    )
    neighbours = neighbour_weights.filter("neighbours > 0")
    edges = links.select("class_id", "partner").dropna()
    roots = connected_components(edges).toDF("class_id", "root")
    is_clique = meets_jaccard_threshold(
        F.size("shared"), 2 * F.col("size") - F.size("shared"), threshold
    )
    group_id = F.when(
        is_clique | F.col("neighbours").isNotNull(), F.coalesce("root", "class_id")
    )
    joined = classes.join(neighbours, "class_id", "left").join(
        roots, "class_id", "left"
    )
    return joined.withColumns({"is_clique": is_clique, "group_id": group_id})


def _find_links(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all links as (class_id, partner, weight), in the format of ``links_by_subsets``."""
    subset_classes = _select_classes_for_subset_join(classes, threshold)
    if subset_classes is None:
        flagged = classes.withColumn("is_crowded", F.lit(False))
    else:
        flags = subset_classes.select("class_id", F.lit(True).alias("is_crowded"))
        flagged = classes.join(flags, "class_id", "left").fillna(False, "is_crowded")
    pairs = stage(similar_classes(flagged, threshold))
    directed_edges = (
        pairs.select(f"{a}.id", f"{b}.id", f"{b}.weight") for a, b in ("ab", "ba")
    )
    links = DataFrame.union(*directed_edges).toDF("class_id", "partner", "weight")
    return (
        links
        if subset_classes is None
        else links.union(links_by_subsets(subset_classes, threshold))
    )


def _prefix_filter_items(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Explode each class into its prefix: every ``item`` that could be a link's rarest shared item.

    At threshold ``t``, the larger of two linked sets shares a fraction of at least ``t`` of its
    items, and the smaller at least ``2t / (1 + t)``. At least that fraction of each set therefore
    sorts at or after their rarest shared item.
    """
    suffix_length = F.size("shared") - F.col("place")
    size = F.col("size")
    return (
        classes.select("*", F.posexplode("shared").alias("place", "item"))
        .filter(meets_jaccard_threshold(suffix_length, size, threshold))
        .withColumn(
            "as_smaller",
            meets_jaccard_threshold(suffix_length, size, 2 / (1 + 1 / threshold)),
        )
    )


def _select_classes_for_subset_join(
    classes: DataFrame, threshold: Fraction
) -> DataFrame | None:
    """Select the classes for which subset enumeration is cheaper than pairwise comparison.

    Returns None if no prefix item is hot. The choice affects only the strategy, never the result.
    """
    prefixes = _prefix_filter_items(classes, threshold)
    aggs = F.count_if("as_smaller").alias("smaller"), F.count("*").alias("members")
    hot_items = (
        prefixes.groupBy(_ITEM).agg(*aggs).filter(F.col("smaller") > BLOCK_CLASSES)
    )
    if hot_items.isEmpty():
        return None
    num_comparisons = F.sum(
        F.when(F.col("as_smaller"), F.col("members")).otherwise(F.col("smaller"))
    )
    costs = (
        salted_join(prefixes, hot_items, _ITEM)
        .groupBy(classes.columns)
        .agg(num_comparisons.alias("met"))
    )
    num_subsets = subset_count(threshold)
    fits_in_row = num_subsets * F.size("shared") <= MAX_SUBSET_ITEMS
    return stage(
        costs.filter(fits_in_row & (num_subsets * SUBSET_COST < F.col("met"))).drop(
            "met"
        )
    )


def similar_classes(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each linked class pair once, as structs ``a`` and ``b`` of ``id`` and ``weight``.

    Two classes both flagged ``is_crowded`` are never compared. The smaller class, ``a``, uses its
    flag as the ``lane`` join key, and a flagged ``b`` joins only where ``lane`` is false.
    """
    record = F.struct("size", F.col("class_id").alias("id"), "weight", "shared")
    is_crowded = F.col("is_crowded")
    lane = F.col("lane")
    bucket_keys = [*_ITEM, "lane"]
    side_filters = {
        "as_a": F.col("as_smaller") & (is_crowded == lane),
        "as_b": ~(is_crowded & lane),
    }
    prefixes = (
        _prefix_filter_items(classes, threshold)
        .withColumn("lane", F.explode(F.lit([False, True])))
        .select(
            *bucket_keys,
            record.alias("record"),
            *(side_filters[name].alias(name) for name in side_filters),
        )
    )
    counts = prefixes.groupBy(bucket_keys).agg(
        *(F.count_if(f"as_{name}").alias(name) for name in "ab")
    )
    has_pairs = (F.col("a") > 0) & (F.col("b") > F.when(lane, 0).otherwise(1))
    candidates = salted_join(prefixes, counts.filter(has_pairs), bucket_keys)
    join_keys = [*bucket_keys, "a_block", "b_block"]

    def build_join_side(side: str, other_side: str) -> DataFrame:
        num_blocks = {
            name: F.ceil(F.col(name) / BLOCK_CLASSES) for name in (side, other_side)
        }
        replicated = candidates.filter(f"as_{side}").select(
            *bucket_keys,
            F.pmod(F.xxhash64("record.id"), num_blocks[side]).alias(f"{side}_block"),
            F.explode(F.sequence(F.lit(0), num_blocks[other_side] - 1)).alias(
                f"{other_side}_block"
            ),
            F.col("record").alias(side),
        )
        # Set the partition count explicitly: the input is small, so Spark would use too few tasks.
        return replicated.repartition(
            get_shuffle_partitions(classes.sparkSession), *join_keys
        )

    a = F.col("a")
    b = F.col("b")
    overlap = F.array_intersect("a.shared", "b.shared")
    return (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), join_keys)
        .filter((a.size < b.size) | ((a.size == b.size) & (a.id < b.id)))
        .filter(
            meets_jaccard_threshold(
                F.size(overlap), a.size + b.size - F.size(overlap), threshold
            )
        )
        .filter(F.get(overlap, 0) == F.col("item"))
        .select(
            *(F.col(name).dropFields("size", "shared").alias(name) for name in "ab")
        )
    )
