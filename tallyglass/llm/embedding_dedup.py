"""Near-duplicate detection using random-hyperplane LSH (Charikar, 2002) and cosine similarity.

1. Exact duplicates are collapsed into one weighted vector.
2. A vector's signature records which side of each random hyperplane it lies on. Consecutive bands
   of its bits are the keys of several hash tables.
3. Vectors that share a label and a key are compared by a sketch: their signatures' first 256 bits.
4. Only vectors in a candidate pair are fetched in full and compared by exact cosine similarity. A
   pair is evaluated in the first table where it collides, so edges are counted without being
   materialised.
5. Spanning forests of the edges are merged into connected components.

Vectors within half the threshold angle of one centre all match each other. Groups of a few hundred
or more near-duplicates are detected that way (``cliques``) and counted in linear time.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.numbers import is_finite, or_zero
from tallyglass.llm import cliques, directions, tasks, tiles
from tallyglass.llm.components import connected_components, merge_roots
from tallyglass.operators.skew import Lookup
from tallyglass.session import run_steps_concurrently
from tallyglass.sources.tables import stage

THRESHOLD = 0.93
RECALL = 0.999

# Key length grows with the largest label's row count, so that a bucket holds at most about this
# many unrelated vectors.
BUCKET_ROWS = 128
MIN_KEY_BITS = 6
SKETCH_BYTES = 32

_DIGEST_COLUMNS = ["digest_1", "digest_2"]
_PRODUCT_BATCH_SIZE = 2**20


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    seed: int = 0,
    block_rows: int = tiles.BLOCK_ROWS,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each row of (vec_id, embedding, label).

    Vectors with the same label and dimension are linked if their double-precision cosine similarity
    is at least ``threshold``. A pair exactly at the threshold is found with probability ``recall``,
    closer pairs with higher probability, and exact duplicates always. ``component_id`` is the
    smallest id in the connected component, and that vector is marked ``kept``.

    A row has no links if its id, label or vector is null, or if the vector is empty, zero or has a
    null or non-finite entry. Each id must identify one vector: a repeated row counts as another
    exact duplicate and gets the same result. Other columns are ignored, and empty input returns no
    rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("The threshold and the recall must lie between 0 and 1")
    spark = embeddings.sparkSession
    rows = _with_digests(embeddings)
    aggs = [F.min("id").alias("id"), F.count("*").alias("weight")]
    aggs += [F.any_value(name).alias(name) for name in ("label", "vector")]
    distinct_df = stage(
        rows.filter(F.isnotnull(_DIGEST_COLUMNS[0])).groupBy(_DIGEST_COLUMNS).agg(*aggs)
    )

    (max_count,) = (
        distinct_df.groupBy("label").count().agg(or_zero(F.max("count"))).first()
    )
    edges = _find_links(
        distinct_df, _Hashing.tuned(max_count, threshold, recall, seed), block_rows
    )
    degrees = edges.groupBy("id").agg(F.sum("partners").alias("partners"))
    roots = connected_components(edges.select("id", "root")).toDF("id", "root")
    n_links = (or_zero("partners") + F.col("weight") - 1).alias("n_links")
    duplicates_df = (
        distinct_df.join(degrees, "id", "left")
        .join(roots, "id", "left")
        .select(*_DIGEST_COLUMNS, n_links, F.coalesce("root", "id").alias("root"))
        .filter(F.col("n_links") > 0)
    )
    joined_df = Lookup.of(duplicates_df, _DIGEST_COLUMNS).join_to(
        rows.select("id", *_DIGEST_COLUMNS), "left"
    )
    component_id = F.coalesce("root", "id")
    return joined_df.select(
        F.col("id").alias("vec_id"),
        or_zero("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


@dataclass(frozen=True)
class _Hashing:
    """LSH parameters, including the maximum Hamming distance between candidates' sketches."""

    threshold: float
    key_bits: int
    tables: int
    max_sketch_distance: int
    seed: int

    @classmethod
    def tuned(
        cls, row_count: int, threshold: float, recall: float, seed: int
    ) -> "_Hashing":
        """Choose the key length and enough hash tables to achieve ``recall``.

        A random hyperplane separates a pair with probability angle / pi.
        """
        split_prob = math.acos(threshold) / math.pi
        key_bits = max((row_count // BUCKET_ROWS).bit_length(), MIN_KEY_BITS)
        n_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-((1 - split_prob) ** key_bits))
        )
        mean = 8 * SKETCH_BYTES * split_prob
        return cls(
            threshold,
            key_bits,
            n_tables,
            math.ceil(mean + 5 * math.sqrt(mean) + 2),
            seed,
        )

    def sides(self, vectors: np.ndarray) -> np.ndarray:
        """Return the signature bits: which side of each hyperplane each vector lies on."""
        shape = vectors.shape[1], max(self.tables * self.key_bits, 8 * SKETCH_BYTES)
        return vectors @ np.random.default_rng(self.seed).standard_normal(shape) > 0

    def by_table(self, bits: np.ndarray) -> np.ndarray:
        """Split each row of signature bits into one band per hash table that it covers."""
        n_tables = min(self.tables, bits.shape[1] // self.key_bits)
        return bits[:, : n_tables * self.key_bits].reshape(
            len(bits), n_tables, self.key_bits
        )

    def candidates(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the pairs with similar sketches in a batch of tiles.

        Pairs that share a clique or already collided in an earlier table are skipped.
        """
        members = batch["members"].flatten()
        table = (
            batch["bucket"]
            .field("table")
            .to_numpy()
            .repeat(tasks.list_sizes(batch["members"]))
        )
        clique = (
            members.field("clique").dictionary_encode().indices.fill_null(-1).to_numpy()
        )
        signatures = tasks.binary_values(members.field("signature"), "u1").reshape(
            len(members), -1
        )
        sketches = signatures[:, :SKETCH_BYTES].copy().view(np.uint64).T.copy()
        for left, right in tiles.pairs_in_tiles(batch["members"]):
            distance = sum(
                np.bitwise_count(w[left] ^ w[right]).astype(np.int16) for w in sketches
            )
            in_same_clique = (clique[left] >= 0) & (clique[left] == clique[right])
            is_candidate = (distance <= self.max_sketch_distance) & ~in_same_clique
            left, right = left[is_candidate], right[is_candidate]
            diff_bits = np.unpackbits(signatures[left] ^ signatures[right], axis=1)
            collides = ~self.by_table(diff_bits).any(axis=2)
            was_seen = (
                collides & (np.arange(collides.shape[1]) < table[left, None])
            ).any(axis=1)
            yield left[~was_seen], right[~was_seen]


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Add a 128-bit digest of the label and vector, or null for rows that cannot be matched."""
    rows = embeddings.select(F.col("vec_id").cast("long"), "label", "embedding")
    has_valid_vector = F.forall("vector", is_finite) & F.exists(
        "vector", lambda x: x != 0
    )
    is_valid = F.col("id").isNotNull() & F.col("label").isNotNull() & has_valid_vector
    return rows.toDF("id", "label", "vector").withColumns(
        {
            name: F.when(is_valid, F.xxhash64(F.lit(name), "label", "vector"))
            for name in _DIGEST_COLUMNS
        }
    )


def _find_links(
    distinct_df: DataFrame, hashing: _Hashing, block_rows: int
) -> DataFrame:
    """Return (id, root, partners) for both clique and LSH edges, counting each edge once."""
    vectors = distinct_df.select("id", "vector")
    with_buckets = partial(_with_buckets, hashing)
    columns = "id", "weight", "label", "size", "signature", "keys"
    signatures_df, centres = run_steps_concurrently(
        distinct_df.sparkSession,
        partial(stage, with_buckets(distinct_df).select(*columns)),
        partial(cliques.find_centres, distinct_df, with_buckets, hashing.threshold),
    )
    if not centres.size_in_bytes:
        signatures_df = signatures_df.withColumn("clique", F.lit(None).cast("long"))
        return stage(_find_lsh_links(signatures_df, vectors, hashing, block_rows))
    buckets_df = signatures_df.select("id", _bucket_ids())
    members = cliques.find_clique_members(
        centres, buckets_df, vectors, hashing.threshold
    )
    signatures_df = stage(signatures_df.join(members, "id", "left"))
    lsh_edges = _find_lsh_links(signatures_df, vectors, hashing, block_rows)
    return stage(lsh_edges.union(_find_clique_links(signatures_df)))


def _with_buckets(hashing: _Hashing, rows: DataFrame) -> DataFrame:
    """Add the ``size``, ``signature``, ``keys`` and ``buckets`` of each labelled ``vector``."""
    schema = "struct<signature: binary, keys: array<long>>"
    signatures_df = tasks.with_computed_column(
        rows, "signed", partial(_compute_signatures, hashing), F.col("vector"), schema
    )
    size = F.size("vector").alias("size")
    return signatures_df.select(*rows.columns, size, "signed.*").select(
        "*", _bucket_ids()
    )


def _bucket_ids() -> Column:
    def build_bucket_id(key: Column, table: Column) -> Column:
        return F.struct("label", "size", table.alias("table"), key.alias("key"))

    return F.transform("keys", build_bucket_id).alias("buckets")


def _compute_signatures(hashing: _Hashing, vectors: pa.ListArray) -> pa.Array:
    """Compute each vector's signature and its key in every hash table."""
    signatures = np.empty(len(vectors), object)
    keys = np.zeros((len(vectors), hashing.tables), int)
    for rows, unit_vectors in directions.unit_vectors_by_length(vectors):
        bits = hashing.sides(unit_vectors)
        signatures[rows] = np.fromiter(map(bytes, np.packbits(bits, axis=1)), object)
        keys[rows] = hashing.by_table(bits) @ (1 << np.arange(hashing.key_bits))
    fields = {
        "signature": pa.array(signatures, pa.binary()),
        "keys": tasks.as_lists(keys.ravel(), np.full(len(keys), hashing.tables)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_lsh_links(
    signatures_df: DataFrame, vectors: DataFrame, hashing: _Hashing, block_rows: int
) -> DataFrame:
    """Return (id, root, partners) per tile: a matched vector's local root and weighted degree."""
    sketch = F.substring("signature", 1, SKETCH_BYTES).alias("signature")
    sketches_df = signatures_df.select("id", "clique", sketch, _bucket_ids())
    tiles_df = tiles.into_tiles(sketches_df, block_rows, F.col("clique"))
    members = tiles_df.select("bucket", "tile", F.inline("members")).drop(
        "clique", "signature"
    )
    candidates = tasks.map_batches(
        tiles_df, partial(_filter_candidates, hashing), members.schema
    )
    metadata = signatures_df.select("id", "weight", "clique", "signature")
    enriched_df = tiles.collect_tile_members(
        candidates.join(metadata, "id").join(vectors, "id")
    )
    return tasks.map_batches(
        enriched_df,
        partial(_verify_candidates, hashing),
        "id long, root long, partners long",
    )


def _find_clique_links(signatures_df: DataFrame) -> DataFrame:
    """Return (id, root, partners) for edges within cliques, which need no pairwise comparison."""
    keys = ["label", "size", "clique"]
    members = signatures_df.dropna(subset="clique")
    totals = members.groupBy(keys).agg(
        F.min("id").alias("root"), F.sum("weight").alias("total")
    )
    joined_df = Lookup.of(totals, keys).join_to(members.select("id", "weight", *keys))
    return joined_df.select("id", "root", F.col("total") - F.col("weight"))


def _filter_candidates(hashing: _Hashing, batches: tasks.Batches) -> tasks.Batches:
    """Yield the members that belong to a candidate pair in their tile."""
    for batch in batches:
        members = batch["members"].flatten()
        is_candidate = np.zeros(len(members), bool)
        for left, right in hashing.candidates(batch):
            is_candidate[left] = is_candidate[right] = True
        tile_indices = np.repeat(
            np.arange(len(batch)), tasks.list_sizes(batch["members"])
        )[is_candidate]
        columns = {name: batch[name].take(tile_indices) for name in ("bucket", "tile")}
        columns |= {
            name: members.field(name).filter(is_candidate) for name in ("side", "id")
        }
        yield pa.record_batch(columns)


def _verify_candidates(hashing: _Hashing, batches: tasks.Batches) -> tasks.Batches:
    for batch in batches:
        members = batch["members"].flatten()
        ids, weights = (members.field(name).to_numpy() for name in ("id", "weight"))
        vectors = directions.rescale(tasks.as_matrix(members.field("vector")))
        norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
        roots = np.arange(len(ids))
        degrees = np.zeros(len(ids), int)
        for left, right in hashing.candidates(batch):
            cosines = _inner_products(vectors, left, right) / (
                norms[left] * norms[right]
            )
            left = left[cosines >= hashing.threshold]
            right = right[cosines >= hashing.threshold]
            np.add.at(degrees, left, weights[right])
            np.add.at(degrees, right, weights[left])
            roots = merge_roots(roots, left, right)
        result = pa.record_batch({"id": ids, "root": ids[roots], "partners": degrees})
        yield result.filter(degrees > 0)


def _inner_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    n_chunks = len(left) * vectors.shape[1] // _PRODUCT_BATCH_SIZE + 1
    chunks = zip(np.array_split(left, n_chunks), np.array_split(right, n_chunks))
    return np.concatenate(
        [np.einsum("ij,ij->i", vectors[a], vectors[b]) for a, b in chunks]
    )
