import hashlib
import tracemalloc
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tallyglass.llm import byte_bpe, pieces, queries
from tallyglass.llm.grammar import Grammar
from tallyglass.llm.perfect_hash import PerfectHash
from tallyglass.llm.pre_tokens import split_pattern
from tallyglass.llm.settings import TOKENIZER
from tallyglass.llm.token_store import TokenStore
from tallyglass.llm.vocabularies import (
    SPLIT_PATTERN,
    TextEncoder,
    parse_ranks,
    read_vocabulary,
)
from tests.comparison import assert_rows
from tests.frames import make_df
from tests.llm.corpus import (
    documents,
    library_ids,
    library_tokenizer,
    make_edge_case_rows,
    prose,
    read_stored_rows,
)

FRAGMENTS = [
    *"aZéÉßÿ'sdtm.,!|<>1 \t\n\x1c\xa0Σ\N{COMBINING CARON}J",
    "'ll",
    "<|endoftext|>",
]
CHARACTERS = st.characters(exclude_categories=["Cs"])
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | CHARACTERS, max_size=40).map("".join)


@cache
def ranks():
    return parse_ranks(read_vocabulary(byte_bpe.VOCABULARY))


@cache
def library_bpe():
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    ).encode_ordinary


@cache
def bpe_encoder():
    return byte_bpe.Encoder(ranks(), split_pattern())


@cache
def text_encoder(file):
    return TextEncoder(read_vocabulary(file))


def test_hash_is_minimal_and_perfect():
    for keys in ([b""], [b"a", b"b"], list(ranks())):
        assert sorted(map(PerfectHash.of(keys).slot, keys)) == list(range(len(keys)))


@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_bpe_encoding_matches_tiktoken(texts):
    assert bpe_encoder().encode(pa.array(texts)).to_pylist() == list(
        map(library_bpe(), texts)
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("abeinst", min_size=1, max_size=3), st.integers(1, 40)))
)
def test_long_words_with_tied_and_overlapping_pairs_match_tiktoken(repeats):
    word = "".join(fragment * count for fragment, count in repeats)
    assert bpe_encoder().encode(pa.array([word])).to_pylist() == [library_bpe()(word)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.text("abeinsté", min_size=1, max_size=3), st.integers(1, 40)))
)
def test_typed_array_merge_matches_tiktoken(repeats):
    word = "".join(fragment * count for fragment, count in repeats) + "q" * 20
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(byte_bpe, "LONG_PIECE_BYTES", 0)
        assert bpe_encoder().encode(pa.array([word])).to_pylist() == [
            library_bpe()(word)
        ]


@pytest.mark.parametrize("letters", ["a", "einst", "qxz", "éßяあ"])
def test_long_word_peak_python_memory_is_under_30x_input_size(letters):
    word = "".join(np.random.default_rng(0).choice(list(letters), 50_000))
    encoder, texts = bpe_encoder(), pa.array([word])
    tracemalloc.start()
    try:
        ids = encoder.encode(texts)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 30 * len(word.encode())
    assert ids.to_pylist() == [library_bpe()(word)]


def test_splitting_matches_tiktoken_across_unicode_versions():
    """A contraction stays intact after a letter or digit; a symbol consumes its apostrophe."""
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x110000, 61),
    ]
    texts = [f"{chr(code_point)}'s" for code_point in code_points]
    encoded = bpe_encoder().encode(pa.array(texts)).to_pylist()
    assert not [text for text, ids in zip(texts, encoded) if ids != library_bpe()(text)]


def test_edge_case_rows_round_trip(spark):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(documents(spark, make_edge_case_rows()))
    )
    expected = [
        (n, library_bpe()(text or ""), (text or "").encode())
        for n, text in make_edge_case_rows()
    ]
    assert_rows(decoded_df.select("doc_id", "ids", "decoded"), expected)
    assert byte_bpe.decode(byte_bpe.encode(documents(spark, []))).isEmpty()


def test_unknown_ids_decode_to_null(spark):
    df = make_df(
        spark, "ids array<int>", [(None,), ([64, None],), ([-1],), ([10**6],), ([64],)]
    )
    assert_rows(byte_bpe.decode(df).select("decoded"), [(None,)] * 4 + [(b"a",)])


def test_round_trip_query_matches_tiktoken(spark, small_data):
    def compute_count_and_digests(text):
        ids = library_bpe()(text)
        contents = ",".join(map(str, ids)), text
        return len(ids), *(
            hashlib.sha256(content.encode()).hexdigest() for content in contents
        )

    docs = read_stored_rows(small_data, "documents", "doc_id", "text")
    assert_rows(
        queries.byte_bpe_round_trip(spark, small_data),
        [(n, *compute_count_and_digests(t)) for n, t in docs],
    )


@pytest.mark.parametrize(
    ("file", "by_word"), [(TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
@settings(deadline=None, max_examples=300)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_per_word_encoding_matches_tokenizers_library(file, by_word, texts):
    encodings = (
        library_tokenizer(file).encode(text, add_special_tokens=False) for text in texts
    )
    expected = [pieces.pack_ids(encoding.ids) for encoding in encodings]
    assert text_encoder(file).encode(pa.array(texts)).to_pylist() == expected
    assert text_encoder(file).by_word == by_word


@pytest.mark.parametrize("token", ["grobnik", "c++", "new york"])
def test_added_token_gets_its_own_id(token):
    tokenizer = Tokenizer.from_buffer(read_vocabulary(TOKENIZER))
    text = f"a {token}, b"
    tokenizer.add_tokens([token])
    expected = pieces.pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)
    assert (
        TextEncoder(tokenizer.to_str().encode()).encode(pa.array([text]))[0].as_py()
        == expected
    )


def test_string_cache_handles_overflow_and_collisions(monkeypatch):
    monkeypatch.setattr(pieces, "MEMO_BYTES", 2000)
    string_cache = pieces.StringCache(str.encode)
    for seed in range(5):
        words = [
            prefix + word
            for word in prose(seed, 99).split()
            for prefix in ("", "x" * 40)
        ]
        assert string_cache(pa.array(words)).to_pylist() == [
            pieces.pack_ids(w.encode()) for w in words
        ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 3)),
    st.integers(1, 40),
    st.integers(-5, 300),
    st.integers(0, 300),
)
@example([0, 0], 8, 1, 2)
@example([2, 0, 2, 0, 1, 1, 1], 2, 0, 0)
def test_deserialised_grammar_extracts_any_range(pattern, repeats, start, stop):
    ids = np.array(pattern * repeats, np.uint32)
    grammar = Grammar.from_bytes(Grammar.compress(ids).to_bytes())
    assert grammar.extract(0, len(grammar)).tolist() == ids.tolist()
    assert grammar.extract(start, stop).tolist() == ids[max(start, 0) : stop].tolist()


def test_repeated_sequences_compress_to_few_symbols():
    pattern = np.random.default_rng(0).integers(200_000, size=500, dtype=np.uint32)
    for ids in (np.tile(pattern, 200), np.full(100_000, 7, np.uint32)):
        grammar = Grammar.compress(ids)
        assert len(grammar.sequence) < 50 and len(grammar.to_bytes()) < 4000
        assert (
            Grammar.from_bytes(grammar.to_bytes()).extract(777, 99_999) == ids[777:-1]
        ).all()


def reference_token_stream(rows):
    offset = 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = library_ids(text, 2)
        yield doc_id, offset, len(ids), ids.tobytes()
        offset += len(ids)


def test_store_round_trips_edge_case_rows_and_token_windows(spark, tmp_path):
    rows = make_edge_case_rows() + [(200 - n, prose(n % 7, 90)) for n in range(100)]
    TokenStore.write(
        documents(spark, rows), str(tmp_path), TOKENIZER, 2, shard_tokens=1000
    )
    store = TokenStore.open(spark, str(tmp_path))
    expected = list(reference_token_stream(rows))
    assert_rows(store.documents(), expected)
    stream = b"".join(row[-1] for row in expected)
    for start, stop in ((0, 3), (store.n_tokens - 5000, store.n_tokens + 9)):
        window = sorted(store.window(start, stop).collect())
        assert b"".join(row.ids for row in window) == stream[4 * start : 4 * stop]


def test_empty_store_is_not_overwritten(spark, tmp_path):
    store = TokenStore.write(documents(spark, []), str(tmp_path), TOKENIZER, 2)
    assert (
        store.n_tokens == 0
        and store.documents().isEmpty()
        and store.window(0, 5).isEmpty()
    )
    with pytest.raises(AnalysisException):
        TokenStore.write(documents(spark, []), str(tmp_path), TOKENIZER, 2)


def test_store_query_matches_tokenizers_library(spark, medium_data):
    stream = reference_token_stream(
        read_stored_rows(medium_data, "documents", "doc_id", "text")
    )
    expected = [(*metadata, zlib.crc32(ids)) for *metadata, ids in stream]
    assert_rows(queries.stored_tokens(spark, medium_data), expected)
