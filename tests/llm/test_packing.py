import math
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyglass.llm import packing, queries
from tallyglass.llm.settings import TOKENIZER
from tallyglass.operators import skew
from tests.comparison import assert_rows, assert_same_rows
from tests.frames import make_df
from tests.llm.corpus import (
    documents,
    library_ids,
    make_edge_case_rows,
    read_stored_rows,
)


def reference_chunks(rows):
    for doc_id, text in rows:
        token_ids = library_ids(text, 0)
        for index, start in enumerate(range(0, len(token_ids), 2048)):
            chunk = token_ids[start : start + 2048]
            yield doc_id, index, start, len(chunk), chunk.tobytes()


def validate_and_count_sequences(packed, capacity=2048):
    """Assert that the sequences have no gaps and fit the capacity, then return their count."""
    lengths = defaultdict(int)
    for row in sorted(packed, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=10))
def test_each_bin_is_maximally_filled_from_remaining_chunks(lengths):
    remaining = Counter(lengths)
    for combination, n_bins in packing.plan_bins(Counter(lengths), 20):
        for _ in range(n_bins):
            subsets = (
                s
                for n in range(remaining.total())
                for s in combinations(remaining.elements(), n + 1)
            )
            assert sum(combination.elements()) == max(
                t for t in map(sum, subsets) if t <= 20
            )
            assert combination <= remaining
            remaining -= combination
    assert not remaining


def test_finds_perfect_packing_missed_by_first_fit_decreasing(spark, either_size):
    rows = [
        (n, 0, length) for n, length in enumerate([5, 4, 4, 3, 2, 2] * 50 + [10] * 150)
    ]
    chunks = make_df(spark, "doc_id long, piece int, length long", rows * 2)
    packed = packing.pack_pieces(chunks, capacity=10).collect()
    assert_same_rows([row[:3] for row in packed], rows * 2)
    assert validate_and_count_sequences(packed, capacity=10) == 500


def test_packing_long_chunks_first_keeps_bin_count_low():
    length_counts = Counter(np.random.default_rng(0).integers(1, 2049, 30_000).tolist())
    assert sum(n_bins for _, n_bins in packing.plan_bins(length_counts, 2048)) <= 15_250


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_pack_documents_matches_bin_plan_and_sorts_output(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    rows = make_edge_case_rows() + [
        (n, "word " * (n % 7 * 150)) for n in range(100, 400)
    ]
    packed = packing.pack_documents(
        documents(spark, rows).repartition(5), TOKENIZER, 0
    ).collect()
    assert_same_rows([row[:5] for row in packed], reference_chunks(rows))
    plan = packing.plan_bins(Counter(row.length for row in packed), 2048)
    assert validate_and_count_sequences(packed) == sum(n_bins for _, n_bins in plan)
    assert packed == sorted(packed, key=lambda row: (row.sequence_id, row.offset))


def test_chunks_with_invalid_lengths_are_left_unassigned(spark):
    schema = "doc_id long, piece int, length long, row string, offset string"
    rows = [(1, 0, length, "kept", "replaced") for length in (None, 0, 11, 10)]
    packed = packing.pack_pieces(make_df(spark, schema, rows), capacity=10)
    assert_rows(
        packed,
        [(*row[:4], None, None) for row in rows[:3]] + [(1, 0, 10, "kept", 0, 0)],
    )
    with pytest.raises(Exception, match="document 1 has no place"):
        packing.assemble_sequences(packed.selectExpr("*", "x'00' AS ids")).collect()


def test_edge_case_rows_round_trip_through_sequences(spark):
    packed = packing.pack_pieces(
        packing.split_documents(documents(spark, make_edge_case_rows()), TOKENIZER, 0)
    )
    rows = packed.collect()
    assert_same_rows([row[:5] for row in rows], reference_chunks(make_edge_case_rows()))
    sequences = {
        row.sequence_id: row.ids for row in packing.assemble_sequences(packed).collect()
    }
    assert len(sequences) == validate_and_count_sequences(rows)
    assert all(
        sequences[row.sequence_id].startswith(row.ids, 4 * row.offset) for row in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert packing.pack_pieces(
        packing.split_documents(documents(spark, []), TOKENIZER, 0)
    ).isEmpty()


def test_query_uses_at_most_one_extra_sequence(spark, medium_data):
    packed = queries.packed_pieces(spark, medium_data).collect()
    chunks = reference_chunks(
        read_stored_rows(medium_data, "documents", "doc_id", "text")
    )
    assert_same_rows(
        [row[:5] for row in packed],
        [(*metadata, zlib.crc32(ids)) for *metadata, ids in chunks],
    )
    assert (
        validate_and_count_sequences(packed)
        <= math.ceil(sum(row.length for row in packed) / 2048) + 1
    )
