"""Exact top-k search by integer inner product, using a bit-sliced index.

The index has one row per block of vectors. Queries are also grouped into blocks, and each side's
blocks are partitioned into bands. Each task streams one index band against one query band, so
neither side has to fit in memory, and each block is shuffled once per band of the other side.
Each task emits at most ``k`` rows per query.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyglass.functions.numbers import sum_or_zero
from tallyglass.llm import bit_slices, tasks
from tallyglass.llm.vectors import SCALE, quantise_embeddings
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.tables import stage

BLOCK_ROWS = 4096
QUERY_BLOCK_ROWS = 4096

# Each task buffers its query band in memory: about this many codes (64 MB), or one block if larger.
BAND_CODES = 2**23

# Queries are scored in batches, sized so one bit slice of all their dimensions has this many words.
_WORDS_AT_ONCE = 2**17
_INDEX = "block long, ids array<long>, lowest array<long>, slices binary"

# Scores that overflow int64 are clamped, and ``beyond`` holds the sign of the overflow (1 or -1).
_FINDS = "query_id long, vec_id long, score long, beyond long"
_BEST_FIRST = [
    ("score", "descending"),
    ("beyond", "descending"),
    ("vec_id", "ascending"),
]


def quantise(embeddings: DataFrame, scale: float = SCALE) -> DataFrame:
    """Quantise (vec_id, embedding) to (vec_id, codes), mapping component x to ``floor(scale * x)``.

    Only rows with a null id or vector, or a null or non-finite component, are filtered out. A code
    that overflows int64 fails the job. Rows are deduplicated by id, keeping the smallest codes.
    Other columns are ignored. The result is staged in the shared directory.
    """
    vectors = quantise_embeddings(embeddings, scale).dropna(subset="vec_id")
    return stage(vectors.groupBy("vec_id").agg(F.min("codes").alias("codes")))


def build_index(vectors: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Index the output of :func:`quantise`. The result can be saved as Parquet and searched later.

    Each block stores its sorted ids, the minimum code per dimension, and the bit slices of the
    codes' offsets from those minimums.
    """
    blocks = _hash_into_blocks(vectors, _parts(vectors.count(), block_rows))
    return stage(tasks.map_batches(blocks, _index_blocks, _INDEX))


def search(
    index: DataFrame, queries: DataFrame, k: int, block_rows: int = QUERY_BLOCK_ROWS
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each quantised query's top ``k`` inner products.

    A query never matches the row with its own id. Ties are broken by smaller id, and a query with
    fewer than ``k`` candidates returns all of them. Shorter vectors are zero-padded. Scores are
    exact; one that overflows int64 fails the job only if it would be returned. The result is empty
    if either input is empty.
    """
    query_count, code_count = queries.agg(
        F.count("*"), sum_or_zero(F.size("codes"))
    ).first()
    query_blocks = _parts(query_count, block_rows)
    index_blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    task_count = get_shuffle_partitions(index.sparkSession)
    index_bands, query_bands = plan_bands(
        index_blocks, query_blocks, code_count, task_count
    )

    def partition_by_cell(
        blocks: DataFrame, index_band: Column, query_band: Column
    ) -> DataFrame:
        replicated_df = blocks.withColumns(
            {"index_band": index_band, "query_band": query_band}
        )
        cell = (F.col("index_band") * query_bands + F.col("query_band")).cast("int")
        return replicated_df.withColumn("cell", cell).repartitionById(
            index_bands * query_bands, "cell"
        )

    block = F.col("block")
    index_cells = partition_by_cell(
        index, block % index_bands, _explode_bands(query_bands)
    )
    query_cells = partition_by_cell(
        _hash_into_blocks(queries, query_blocks),
        _explode_bands(index_bands),
        block % query_bands,
    )
    block_pairs = index_cells.join(query_cells.hint("merge"), "cell").select(
        "ids", "lowest", "slices", "members"
    )
    candidates = tasks.map_batches(block_pairs, partial(_search, k), _FINDS)
    window = Window.partitionBy("query_id").orderBy(
        F.desc("score"), F.desc("beyond"), "vec_id"
    )
    error_message = F.format_string(
        "The score of %s for %s outgrows 64 bits", "vec_id", "query_id"
    )
    score = F.when(F.col("beyond") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    ranked_df = candidates.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )
    return ranked_df.select("query_id", "rank", "vec_id", score.alias("score"))


def plan_bands(
    index_blocks: int, query_blocks: int, query_codes: int, task_count: int
) -> tuple[int, int]:
    """Choose index and query band counts that minimise replication for about ``task_count`` tasks.

    More tasks are used if a query band would otherwise exceed ``BAND_CODES``.
    """
    balanced_bands = math.ceil(math.sqrt(task_count * query_blocks / index_blocks))
    query_bands = min(
        max(balanced_bands, _parts(query_codes, BAND_CODES)), query_blocks
    )
    return min(_parts(task_count, query_bands), index_blocks), query_bands


def _parts(total: int, size: int) -> int:
    return max(math.ceil(total / size), 1)


def _explode_bands(band_count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(band_count - 1)))


def _hash_into_blocks(vectors: DataFrame, block_count: int) -> DataFrame:
    """Hash-partition vectors evenly by their unique id into ``block_count`` sorted lists."""
    block = F.pmod(F.xxhash64("vec_id"), F.lit(block_count)).alias("block")
    members = F.sort_array(F.collect_list(F.struct("vec_id", "codes")))
    return vectors.groupBy(block).agg(members.alias("members"))


def _index_blocks(batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        for block, members in zip(batch["block"].to_pylist(), batch["members"]):
            ids, codes = members.values.flatten()
            codes = tasks.as_matrix(codes, max(tasks.list_sizes(codes).max(), 1))
            lowest = codes.min(axis=0)
            slices = bit_slices.to_slices((codes - lowest).view(np.uint64).T).tobytes()
            row = {
                "block": block,
                "ids": ids.to_numpy(),
                "lowest": lowest,
                "slices": slices,
            }
            yield pa.RecordBatch.from_pylist([row])


def _search(k: int, batches: tasks.Batches) -> tasks.Batches:
    """Yield a task's top ``k`` per query, merging when new candidates outnumber retained ones."""
    buffer = []
    for candidates in _search_blocks(k, batches):
        buffer.append(candidates)
        if sum(map(len, buffer)) > 2 * len(buffer[0]):
            buffer = [_keep_top_k(buffer, k)]
    if buffer:
        yield _keep_top_k(buffer, k)


def _keep_top_k(candidates: list[pa.RecordBatch], k: int) -> pa.RecordBatch:
    ranked = pa.concat_batches(candidates).sort_by(
        [("query_id", "ascending"), *_BEST_FIRST]
    )
    query_ids = ranked["query_id"].to_numpy()
    return ranked.filter(
        np.arange(len(ranked)) - np.searchsorted(query_ids, query_ids) < k
    )


def _search_blocks(k: int, batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        for ids, lowest, slices, queries in zip(*batch.columns):
            ids, lowest = ids.values.to_numpy(), lowest.values.to_numpy()
            shape = -1, len(lowest), math.ceil(len(ids) / 64)
            slices = np.frombuffer(slices.as_py(), "<u8").reshape(shape)
            step = max(_WORDS_AT_ONCE // slices[0].size, 1)
            query_batches = (
                queries.values[i : i + step] for i in range(0, len(queries), step)
            )
            yield pa.concat_batches(
                [_top_k_in_block(ids, lowest, slices, q, k) for q in query_batches]
            )


def _top_k_in_block(
    ids: np.ndarray,
    lowest: np.ndarray,
    slices: np.ndarray,
    queries: pa.StructArray,
    k: int,
) -> pa.RecordBatch:
    query_ids = queries.field("vec_id").to_numpy()
    weights = tasks.as_matrix(queries.field("codes"), len(lowest))
    sums = bit_slices.weighted_sums(slices, weights)
    query_indices, row_indices = bit_slices.select_top_k_rows(
        sums, bit_slices.to_bitmap(ids != query_ids[:, None]), k
    )
    # Correct each sum for the offsets and bit complements. Use Python integers to avoid overflow.
    shifts = lowest.astype(object) + (weights < 0).astype(object) * (
        2 ** len(slices) - 1
    )
    exact = (
        bit_slices.values_at(sums, query_indices, row_indices)
        + (weights * shifts).sum(axis=1)[query_indices]
    )
    clamped = np.clip(exact, -(2**63), 2**63 - 1)
    scores = {
        "score": clamped.astype(np.int64),
        "beyond": np.sign(exact - clamped).astype(np.int64),
    }
    return pa.record_batch(
        {"query_id": query_ids[query_indices], "vec_id": ids[row_indices], **scores}
    )
