"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and Golay-code fuzzy keys.

Each fingerprint is split into three segments. If two are within Hamming distance 3, then either

* one segment is equal and the next, cyclically, differs in at most two bits, or
* each segment differs in exactly one bit.

A fingerprint therefore gets a blocking key for each segment paired with each fuzzy index of the
next, and one for each combination of the three segments' fuzzy indices: about 48 keys in total.
Fingerprints within the distance always share a key. Keys have at least 33 bits, so buckets stay
small even with billions of documents.
"""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm import golay, tasks, tiles
from tallyglass.llm.components import connected_components, merge_roots
from tallyglass.operators.skew import Lookup
from tallyglass.sources.tables import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# The (bit offset, width) of each segment.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

_SHINGLE_BATCH_SIZE = 2**16 - 1


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row of ``docs`` (doc_id, text).

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    more than half of the shingles' XXH64 hashes, so a tie gives 0. Text with too few words forms
    one shingle; null or blank text has fingerprint 0 and is matched like any other.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, with no
    false negatives. ``component_id`` is the smallest ID in the connected component. Duplicate rows
    get identical results. Rows with a null ID are never linked and get a null component. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE or shingle_words < 1:
        raise ValueError(
            f"Needs a distance of 0 to {MAX_DISTANCE} and shingles of a word or more"
        )
    texts = tasks.use_all_cores(docs.select(F.col("doc_id").cast("long"), "text"))
    compute = partial(_compute_fingerprints, shingle_words)
    text = tasks.text_or_empty("text")
    fingerprints = stage(
        tasks.with_computed_column(texts, "fingerprint", compute, text, "long").drop(
            "text"
        )
    )

    # Deduplicate by fingerprint, so any number of exact copies become one row with the smallest ID.
    min_id = F.min("doc_id").alias("id")
    max_id = F.max("doc_id").alias("last_id")
    distinct = stage(fingerprints.dropna().groupBy("fingerprint").agg(min_id, max_id))
    edges = link_fingerprints(distinct.select("id", "fingerprint"), max_distance)
    roots = distinct.join(connected_components(edges).toDF("id", "root"), "id", "left")
    components = roots.select(
        "fingerprint", F.coalesce("root", "id").alias("smallest"), "last_id"
    )
    lookup = Lookup.of(
        components.filter("smallest < last_id").drop("last_id"), ["fingerprint"]
    )
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("smallest", "doc_id"))
    joined = lookup.join_to(fingerprints, "left")
    return joined.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each :func:`near_duplicates` component.

    All columns are preserved. Rows that share an ID are deduplicated, and all rows with a null ID
    are kept. Empty input gives an empty result.
    """
    components = near_duplicates(docs, shingle_words, max_distance).dropna()
    is_canonical = (F.max("component_id") == F.col("doc_id")).alias("is_first")
    per_id = components.groupBy("doc_id").agg(
        is_canonical, F.count("*").alias("copies")
    )
    duplicates = Lookup.of(
        per_id.filter("NOT is_first OR copies > 1").drop("copies"), ["doc_id"]
    )
    nested = docs.select(
        F.col("doc_id").cast("long"), tasks.row_as_struct(docs).alias("row")
    )
    deduplicated = duplicates.join_to(nested, "left_anti")
    repeated_ids = duplicates.table.filter("is_first").select("doc_id")
    if repeated_ids.count():
        repeated_rows = Lookup.of(repeated_ids, ["doc_id"]).join_to(nested, "left_semi")
        deduplicated = deduplicated.unionByName(
            repeated_rows.dropDuplicates(["doc_id"])
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_rows: int = tiles.BLOCK_ROWS,
) -> DataFrame:
    """Return (id, root) edges spanning the near-duplicate components of (id, fingerprint) rows."""
    keyed = tasks.with_computed_column(
        fingerprints, "buckets", fuzzy_keys, F.col("fingerprint"), "array<long>"
    )
    members = tiles.into_tiles(keyed, block_rows).select("members")
    return tasks.map_batches(
        members, partial(_verify_candidates, max_distance), "id long, root long"
    )


def fuzzy_keys(fingerprints: pa.Array) -> pa.ListArray:
    """Return each 64-bit fingerprint's blocking keys. Any two within three bits share a key."""
    values = fingerprints.to_numpy()
    segments = [(values >> offset) & (2**width - 1) for offset, width in SEGMENTS]
    indices = [golay.nearby_indices(segment) for segment in segments]
    is_primary = np.arange(golay.NUM_NEARBY_INDICES) == 0
    keys, masks = [], []
    for family, (exact, fuzzy) in enumerate(
        zip(segments, indices[1:] + indices[:1]), start=1
    ):
        keys.append(
            (family << 2 * golay.INDEX_BITS | exact[:, None]) << golay.INDEX_BITS
            | fuzzy
        )
        masks.append(is_primary | (fuzzy != fuzzy[:, :1]))

    # Segments one bit apart include each other's primary index, so they also match on the smaller.
    combined, combined_mask = np.zeros((len(values), 1), int), np.ones(
        (len(values), 1), bool
    )
    for fuzzy in indices:
        combined = np.hstack(
            [combined << golay.INDEX_BITS | col[:, None] for col in fuzzy.T]
        )
        combined_mask = np.hstack(
            [
                combined_mask & col[:, None]
                for col in (is_primary | (fuzzy < fuzzy[:, :1])).T
            ]
        )
    keys = np.hstack([*keys, combined])
    masks = np.hstack([*masks, combined_mask])
    return tasks.as_lists(keys[masks], masks.sum(axis=1))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    fingerprints = b"".join(
        _compute_fingerprint(shingle_words, text) for text in encoded
    )
    return pa.array(np.frombuffer(fingerprints, np.int64))


def _compute_fingerprint(shingle_words: int, text: bytes) -> bytes:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts, n_shingles = np.zeros(64, int), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return np.packbits(2 * bit_counts > n_shingles).tobytes()


def _verify_candidates(max_distance: int, batches: tasks.Batches) -> tasks.Batches:
    """Filter candidate pairs by Hamming distance and yield the matches as a spanning forest."""
    for batch in batches:
        members = batch["members"].flatten()
        ids, fingerprints = (
            members.field(name).to_numpy() for name in ("id", "fingerprint")
        )
        roots = np.arange(len(ids))
        for left, right in tiles.pairs_in_tiles(batch["members"]):
            is_match = (
                np.bitwise_count(
                    (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
                )
                <= max_distance
            )
            roots = merge_roots(roots, left[is_match], right[is_match])
        yield pa.record_batch({"id": ids, "root": ids[roots]}).filter(ids != ids[roots])
