"""Text quality signals: word, symbol and repetition counts that help identify prose."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm import tasks
from tallyglass.llm.words import WHITE_SPACE, Words, split_words

SYMBOLS = "[#*$%&|<>]"
WINDOW_WORDS = 3

# Approximate number of distinct windows compared at a time, regardless of text length.
WINDOW_BATCH_SIZE = 2**20

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add exact counts over each row's full ``text``, plus ``text_hash`` to identify duplicates.

    ================== ===========================================================================
    ``n_words``        Runs of characters other than ASCII whitespace
    ``word_chars``     Code points in words
    ``n_symbols``      Characters matching ``SYMBOLS``
    ``n_dup_lines``    Non-blank lines, split on line feeds, that duplicate an earlier line
    ``n_repeat_words`` Words in any three-word window (trigram) that repeats within the text
    ================== ===========================================================================

    All counts are 0 for null or empty text. Rows are processed independently, including duplicates.
    Input columns are preserved unless an added column has the same name. Empty input gives no rows.
    """
    text = tasks.text_or_empty("text")
    temp_col = COUNT_COLUMNS[0]
    counts_df = tasks.with_computed_column(
        tasks.use_all_cores(docs), temp_col, _count, text, "array<long>"
    )
    count_cols = {name: F.col(temp_col)[i] for i, name in enumerate(COUNT_COLUMNS)}
    return counts_df.withColumns({**count_cols, "text_hash": F.xxhash64(text)})


def _count(texts: pa.Array) -> pa.ListArray:
    words = split_words(texts)
    vocab = words.vocabulary.cast(pa.string())

    def sum_by_text(
        text_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices, weights, len(texts)).astype(np.int64)

    counts = [
        sum_by_text(words.owners),
        sum_by_text(words.owners, pc.utf8_length(vocab).to_numpy()[words.ids]),
        sum_by_text(
            words.owners, pc.count_substring_regex(vocab, SYMBOLS).to_numpy()[words.ids]
        ),
        sum_by_text(_find_repeated_lines(texts)),
        sum_by_text(words.owners[_is_in_repeated_window(words)]),
    ]
    return tasks.as_lists(
        np.column_stack(counts).ravel(), np.full(len(texts), len(counts))
    )


def _find_repeated_lines(texts: pa.Array) -> np.ndarray:
    """Return the text index of each non-blank line that duplicates an earlier line in its text."""
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim(lines, WHITE_SPACE)).to_numpy() > 0
    text_indices = np.repeat(np.arange(len(texts)), tasks.list_sizes(lines_by_text))
    keys = np.sort(
        (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return keys[1:][keys[1:] == keys[:-1]] >> 32


def _is_in_repeated_window(words: Words) -> np.ndarray:
    """Flag words in repeated windows, bucketing by hash so equal windows are compared together."""
    end_text_indices = words.owners[WINDOW_WORDS - 1 :]
    is_window = end_text_indices == words.owners[: len(end_text_indices)]
    bucket_count = len(is_window) // WINDOW_BATCH_SIZE + 1
    hashes = np.zeros(len(is_window), np.uint32)
    for offset in range(WINDOW_WORDS):
        hashes += words.ids[offset : offset + len(is_window)].view(np.uint32)
        hashes *= _HASH_MULTIPLIER
    buckets = (hashes >> 16) % bucket_count
    is_covered = np.zeros(len(words.ids), bool)
    for bucket in range(bucket_count):
        starts = _find_repeated_windows(
            words, np.flatnonzero(is_window & (buckets == bucket))
        )
        for offset in range(WINDOW_WORDS):
            is_covered[starts + offset] = True
    return is_covered


def _find_repeated_windows(words: Words, starts: np.ndarray) -> np.ndarray:
    """Return the start indices of repeated windows, pruning unique prefixes one word at a time."""
    group_ids = words.owners[starts]
    for offset in range(WINDOW_WORDS):
        prefix_keys = pa.array(
            group_ids.astype(np.int64) << 32 | words.ids[starts + offset]
        )
        group_ids = prefix_keys.dictionary_encode().indices.to_numpy()
        is_repeated = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_repeated]
        group_ids = group_ids[is_repeated]
    return starts
