"""Distributed connected components for graphs of any size.

Hooking and pointer jumping reduce each component to a star, shortening paths by a constant factor
per iteration. Each iteration is staged to the shared directory, and joins on the roots of large
stars are salted, so no component has to fit in a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.operators.skew import salted_join
from tallyglass.sources.tables import IterationStager


def connected_components(
    input_edges: DataFrame, contract: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Return (node, root) for each non-root node; the root is the smallest id in its component.

    ``input_edges`` has two integer id columns. The optional ``contract`` step receives the distinct
    edges as (node, root), with the smaller id as root, and may return fewer edges with the same
    connectivity.
    """
    endpoints = F.col("a").cast("long"), F.col("b").cast("long")
    oriented = (
        input_edges.toDF("a", "b")
        .select(F.greatest(*endpoints), F.least(*endpoints))
        .toDF("node", "root")
    )
    distinct_edges = oriented.filter(F.col("node") > F.col("root")).distinct()
    stager = IterationStager()
    edges = stager.stage(contract(distinct_edges) if contract else distinct_edges)
    while not _is_star_forest(edges):
        edges = stager.stage(_hook_and_jump(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node points to exactly one root and no root has an outgoing edge."""
    sources = edges.select("node", F.lit(1).alias("points"))
    targets = edges.select("root", F.lit(0))
    degrees = sources.union(targets).groupBy("node").agg(F.sum("points"), F.count("*"))
    return (
        degrees.toDF("node", "points", "uses").filter("points > 0 AND uses > 1").count()
        == 0
    )


def _hook_and_jump(edges: DataFrame) -> DataFrame:
    """Hook each node's other roots to its minimum root, then pointer-jump once on every edge."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    other_roots = salted_join(edges, min_roots, ["node"]).filter(
        F.col("root") > F.col("smallest")
    )
    hooked = min_roots.union(other_roots.select("root", "smallest")).toDF(
        "node", "root"
    )
    next_hops = min_roots.toDF("root", "next")
    jumped = salted_join(hooked, next_hops, ["root"], "left", skew_source=edges)
    return jumped.select("node", F.coalesce("next", "root").alias("root")).distinct()
