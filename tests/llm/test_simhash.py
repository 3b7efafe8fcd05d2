import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tallyglass.llm import golay, queries, simhash
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    prose,
    reference_connected_components,
    read_stored_rows,
)


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowercased)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints, a, b) <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def hamming_distance(fingerprints, a, b):
    return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()


def signed(value):
    return value - (value >> 63 << 64)


def test_words_within_two_bits_share_golay_index():
    words = np.random.default_rng(0).integers(2**23, size=3000)
    indices = golay.nearby_indices(words)
    assert {len(set(row)) for row in indices.tolist()} == {1, 6}
    for a, b in combinations(range(23), 2):
        neighbour_indices = golay.nearby_indices(words ^ (1 << a) ^ (1 << b))
        assert (
            (indices[:, :, None] == neighbour_indices[:, None, :])
            .any(axis=(1, 2))
            .all()
        )


@pytest.mark.parametrize(
    "value", [0, 2**64 - 1, *map(random.Random(0).getrandbits, [64] * 3)]
)
def test_fingerprints_within_three_bits_share_fuzzy_key(value):
    masks = [
        sum(1 << b for b in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    keys = simhash.fuzzy_keys(pa.array([signed(value ^ mask) for mask in masks]))
    is_shared = np.isin(keys.flatten().to_numpy(), keys[0].as_py())
    assert np.logical_or.reduceat(is_shared, keys.offsets.to_numpy()[:-1]).all()


@pytest.mark.parametrize("distance", [1, 3])
def test_components_of_dense_fingerprint_cluster_match_brute_force(spark, distance):
    rng = random.Random(1)
    cluster = {
        sum(1 << bit for bit in rng.sample(range(64), 1 + n % 5)) for n in range(400)
    }
    fingerprints = dict(enumerate(map(signed, cluster)))
    df = make_df(spark, "id long, fingerprint long", list(fingerprints.items()))
    edges = simhash.link_fingerprints(df, distance, block_rows=32).collect()
    assert reference_connected_components(fingerprints, edges) == reference_components(
        fingerprints, distance
    )


def test_near_duplicates_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (20, "w x y z"), (21, "W\tx  y\nZ")]
    fingerprints = [
        (doc_id, signed(reference_fingerprint(text))) for doc_id, text in rows
    ]
    roots = reference_components(
        {doc_id: value for doc_id, value in fingerprints if doc_id is not None}
    )
    actual_df = simhash.near_duplicates(documents(spark, rows))
    assert_rows(
        actual_df,
        [(doc_id, value, roots.get(doc_id)) for doc_id, value in fingerprints],
    )
    assert roots[2] == 0 and roots[21] == 20


def test_deduplication_keeps_one_document_per_cluster(spark):
    text = prose(0, 3000)
    expected = [(1, text), (4, prose(2, 50)), (None, text)]
    docs = documents(
        spark,
        [*expected, (1, text), (2, text), (3, f"{text} more"), (3, f"{text} more")],
    )
    assert_rows(
        simhash.drop_near_duplicates(docs), documents(spark, expected).collect()
    )


def test_accepts_empty_input_and_rejects_unsupported_distance(spark):
    assert simhash.near_duplicates(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        simhash.near_duplicates(documents(spark, []), max_distance=4)


def test_query_matches_brute_force(spark, medium_data):
    docs = read_stored_rows(medium_data, "documents", "doc_id", "text")
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_components(fingerprints).items()
    ]
    assert_rows(queries.simhash_duplicates(spark, medium_data), expected)
