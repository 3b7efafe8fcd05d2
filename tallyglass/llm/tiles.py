"""Self-join on hash buckets without materialising a row per pair or creating oversized groups.

Each bucket becomes one *tile*: a row that lists its members. A skewed bucket is split into blocks,
with one tile per pair of blocks, so each pair of members is still generated exactly once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import as_flag, or_zero
from tallyglass.llm import tasks
from tallyglass.operators.skew import Lookup
from tallyglass.session import get_shuffle_partitions

BLOCK_ROWS = 1024
PAIRS_AT_ONCE = 2**16

# Approximate number of rows sampled per full block to estimate bucket sizes. The estimate only
# affects how the work is partitioned, never which pairs are generated.
SIGHTINGS_PER_BLOCK = 32


def into_tiles(
    rows: DataFrame, block_rows: int = BLOCK_ROWS, clique: Column | None = None
) -> DataFrame:
    """Group ``rows`` with a unique ``id`` and an array of ``buckets`` into (bucket, tile, members).

    Each member holds its row's other columns and a ``side``: -1 or 1 in a two-block tile, else 0.
    Rows with the same non-null ``clique`` are already connected and need not be compared. Blocks
    of a bucket's largest clique are not paired with each other, which keeps its cost linear.
    """
    clique = F.lit(None).cast("int") if clique is None else clique
    member_cols = [name for name in rows.columns if name != "buckets"]

    def explode_buckets(df: DataFrame) -> DataFrame:
        exploded_df = df.select(
            F.explode_outer("buckets").alias("bucket"), *member_cols
        )
        return exploded_df.withColumn("_hash", F.xxhash64("bucket"))

    sample_interval = max(block_rows // SIGHTINGS_PER_BLOCK, 1)
    sample_df = explode_buckets(
        rows.filter(F.pmod(F.hash("id"), F.lit(sample_interval)) == 0)
    )
    skew_lookup = Lookup.of(
        _find_skewed_buckets(sample_df, clique, block_rows / sample_interval), ["_hash"]
    )

    # Clique blocks are numbered after the regular (non-clique) blocks.
    in_clique = F.coalesce(clique == F.col("_clique"), F.lit(False))
    regular_blocks = F.coalesce("_loose_blocks", F.lit(1))
    clique_blocks = or_zero("_clique_blocks")
    id_hash = F.xxhash64("id")
    block_id = F.when(
        in_clique, regular_blocks + F.pmod(id_hash, clique_blocks)
    ).otherwise(F.pmod(id_hash, regular_blocks))
    paired_blocks = F.sequence(
        F.lit(0), regular_blocks - 1 + clique_blocks * as_flag(~in_clique)
    )
    tile = F.shiftleft(F.least("_own", "_other"), 32) + F.greatest("_own", "_other")
    side = F.sign(F.col("_own") - F.col("_other")).cast("tinyint")
    return collect_tile_members(
        skew_lookup.join_to(explode_buckets(rows), "left")
        .select(
            "bucket",
            *member_cols,
            block_id.alias("_own"),
            F.explode(paired_blocks).alias("_other")
        )
        .select("bucket", tile.alias("tile"), side.alias("side"), *member_cols)
    )


def collect_tile_members(members: DataFrame) -> DataFrame:
    """Collect members by ``bucket`` and ``tile``, dropping tiles with fewer than two members.

    The partition count is fixed because tiles cost far more to process than their size suggests.
    """
    member_cols = [name for name in members.columns if name not in ("bucket", "tile")]
    return (
        members.repartition(
            get_shuffle_partitions(members.sparkSession), "bucket", "tile"
        )
        .groupBy("bucket", "tile")
        .agg(F.collect_list(F.struct(member_cols)).alias("members"))
        .filter(F.size("members") > 1)
    )


def pairs_in_tiles(tiles: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of candidate pairs, as indices into the flattened tile members."""
    sizes = tasks.list_sizes(tiles)
    sides = tiles.flatten().field("side").to_numpy()
    pair_counts = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(sides)) - 1
    pair_offsets = tasks.offsets(pair_counts)
    batch_starts = np.flatnonzero(
        np.diff(pair_offsets[:-1] // PAIRS_AT_ONCE, prepend=-1)
    )
    for start, stop in zip(batch_starts, [*batch_starts[1:], len(sides)]):
        left = np.repeat(np.arange(start, stop), pair_counts[start:stop])
        right = (
            left
            + 1
            + np.arange(pair_offsets[start], pair_offsets[stop])
            - pair_offsets[left]
        )
        is_candidate = sides[left] + sides[right] == 0
        yield left[is_candidate], right[is_candidate]


def _find_skewed_buckets(
    sample_df: DataFrame, clique: Column, samples_per_block: float
) -> DataFrame:
    """Return each multi-block bucket's largest clique and its clique and regular block counts."""
    clique_size = F.when(F.col("_clique").isNotNull(), F.col("count"))
    max_clique_size = or_zero(F.max(clique_size))
    return (
        sample_df.groupBy("_hash", clique.alias("_clique"))
        .count()
        .groupBy("_hash")
        .agg(
            F.sum("count").alias("_sightings"),
            F.max_by("_clique", clique_size).alias("_clique"),
            F.ceil(max_clique_size / samples_per_block).alias("_clique_blocks"),
            (F.floor((F.sum("count") - max_clique_size) / samples_per_block) + 1).alias(
                "_loose_blocks"
            ),
        )
        .filter(F.col("_sightings") > samples_per_block)
    )
