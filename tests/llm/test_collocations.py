import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyglass.llm import duckdb_sql, phrase_counts, queries, tasks
from tallyglass.llm.collocations import mine_collocations, score_phrases
from tallyglass.llm.multikey_quicksort import frequent_prefixes
from tallyglass.llm.suffixes import Suffixes, block_sizes
from tallyglass.operators import skew
from tests.comparison import assert_matches_sql, assert_rows
from tests.frames import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    prose,
    read_stored_rows,
    with_clashing_columns,
)


def documents(spark, rows):
    return with_clashing_columns(make_df(spark, "lang string, text string", rows))


def reference_ngram_counts(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                ngrams = {words[start : start + size] for size in range(max_words + 1)}
                counts.update(
                    ("und" if lang is None else lang, ngram) for ngram in ngrams
                )
    return counts


def reference_collocations(rows, max_words=3, min_count=10, top=2000):
    counts = reference_ngram_counts(rows, max_words)
    by_lang = {}
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= min_count
    }
    fragments = {
        (lang, words[start:stop])
        for (lang, words), freq in candidates.items()
        for stop in range(len(words) + 1)
        for start in range(stop)
        if stop - start < len(words) and 2 * freq >= counts[lang, words[start:stop]]
    }
    for lang, words in candidates.keys() - fragments:
        freq = counts[lang, words]
        splits = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, k = min(
            (10**6 * freq * freq // (x * y), k) for k, (x, y) in enumerate(splits)
        )
        by_lang.setdefault(lang, []).append(
            (" ".join(words), freq, *splits[k], counts[lang, ()], score)
        )
    for lang, phrases in by_lang.items():
        phrases.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(phrases[:top], start=1)
        )


def make_skewed_rows():
    """Return a corpus heavily skewed towards one language, word, bigram and trigram."""
    rng = random.Random(0)
    phrases = (
        f"of the w{rng.randrange(3000)} {prose(n, 1)} of the day" for n in range(30_000)
    )
    return [
        ("en" if n % 9 else "de", " ".join(next(phrases) for _ in range(50)))
        for n in range(600)
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(1, 3)), max_size=80),
    st.integers(1, 4),
    st.integers(1, 6),
)
def test_quicksort_counts_each_frequent_prefix_once(weighted_keys, depth, min_count):
    keys, weights = np.array(weighted_keys, int).reshape(-1, 2).T
    pointers = np.arange(max(len(keys) - depth + 1, 0))
    expected = Counter()
    for start in pointers:
        for length in range(1, depth + 1):
            expected[tuple(keys[start : start + length])] += weights[start]
    result = frequent_prefixes(keys, pointers, weights[pointers], depth, min_count)
    prefixes = [
        (tuple(keys[start : start + length]), n) for start, length, n in zip(*result)
    ]
    assert sorted(prefixes) == sorted(
        item for item in expected.items() if item[1] >= min_count
    )


@pytest.mark.parametrize("max_words", [1, 2, 4])
def test_counts_are_exact_with_hot_prefixes_and_small_buckets(
    spark, monkeypatch, max_words
):
    monkeypatch.setattr(phrase_counts, "SAMPLED_SHARE", 0.3)
    monkeypatch.setattr(phrase_counts, "BUCKET_SUFFIXES", 2000)
    rows = make_skewed_rows()[:200]
    counts = reference_ngram_counts(rows, max_words).items()
    expected = [
        (lang, " ".join(words), count) for (lang, words), count in counts if count >= 3
    ]
    assert_rows(
        phrase_counts.count_phrases(documents(spark, rows), max_words, 3), expected
    )


def test_oversized_bucket_merges_duplicates_from_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "BUCKET_SUFFIXES", 2)
    rows = [("en", "a b c a b d")] * 16
    assert_rows(
        mine_collocations(documents(spark, rows).repartition(16)),
        reference_collocations(rows),
    )


def test_buckets_are_balanced_on_skewed_input(spark, monkeypatch):
    monkeypatch.setattr(phrase_counts, "SAMPLED_SHARE", 0.3)
    rows = make_skewed_rows()
    routes = phrase_counts.Routes.plan(documents(spark, rows).select("lang", "text"), 3)
    (blocks,) = routes.send(
        [pa.record_batch([*map(pa.array, zip(*rows))], ["lang", "text"])]
    )
    bucket_sizes = np.bincount(blocks["bucket"], block_sizes(blocks))
    assert len(bucket_sizes) == 8 and bucket_sizes.max() < 1.6 * bucket_sizes.mean()


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
def test_handles_edge_case_rows_ties_and_longer_phrases(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    tied_text = "z y. \N{FULLWIDTH TILDE} x;😀 w:É\tv!é\x0bu? é  u"
    rows = [
        (lang, text)
        for lang in (None, "und", "", "a b")
        for text in [*EDGE_CASE_TEXTS[:-2], tied_text]
    ]
    rows = rows * 2 + [("en", text) for text in EDGE_CASE_TEXTS[-2:]]
    result = mine_collocations(documents(spark, rows), max_words=4, min_count=2, top=50)
    assert_rows(result, reference_collocations(rows, max_words=4, min_count=2, top=50))


@settings(deadline=None)
@given(
    st.lists(st.text("aBé😀 \t.\n", max_size=60)), st.integers(1, 4), st.integers(1, 20)
)
def test_chunking_long_texts_preserves_suffixes(texts, max_words, slice_size):
    def count_suffixes(chunks):
        counts = Counter()
        for chunk in chunks:
            for (lang, *words), weight in zip(chunk.keys, chunk.weights):
                counts[
                    chunk.langs[lang].as_py(), *chunk.vocabulary.take(words).to_pylist()
                ] += weight
        return counts

    langs = [str(n % 2) for n in range(len(texts))]
    docs = pa.record_batch([langs, texts], pa.schema({"lang": "str", "text": "str"}))
    expected = count_suffixes([Suffixes.of_texts(docs, max_words)])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tasks, "SLICE_SIZE", slice_size)
        assert count_suffixes(Suffixes.of_batches(iter([docs]), max_words)) == expected


def test_long_text_yields_suffixes_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(tasks, "SLICE_SIZE", 6000)
    docs = pa.record_batch(
        {"lang": ["en"], "text": [" ".join(map(str, range(10_000, 60_000)))]}
    )
    sizes = [chunk.weights.sum() for chunk in Suffixes.of_batches(iter([docs]), 3)]
    assert sum(sizes) == 50_000 and max(sizes) <= 1001


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**15
    counts = [("en", "", 9 * n), ("en", "x", n + 1), ("en", "y", n), ("en", "x y", n)]
    scored = score_phrases(
        make_df(spark, "lang string, phrase string, count long", counts)
    )
    assert_rows(scored, [("en", "x y", n, n + 1, n, 9 * n, 999_999)])


@pytest.mark.parametrize("rows", [[], [("en", None), (None, " . ")]])
def test_input_without_words_returns_no_rows(spark, rows):
    assert mine_collocations(documents(spark, rows), min_count=1).isEmpty()


def test_query_matches_brute_force(spark, medium_data):
    result = queries.collocations(spark, medium_data)
    assert_rows(
        result,
        reference_collocations(
            read_stored_rows(medium_data, "documents", "lang", "text")
        ),
    )


def test_query_matches_sql(spark, small_data):
    assert_matches_sql(
        queries.collocations(spark, small_data), duckdb_sql.COLLOCATIONS_SQL, small_data
    )
