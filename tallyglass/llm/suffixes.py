"""Text suffixes truncated to a few words, stored as arrays that tasks can sort and shuffle."""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyglass.llm import tasks
from tallyglass.llm.words import WHITE_SPACE, split_words

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

# Sentinels that never occur as words. FILLER pads a suffix past the end of its delimited segment.
# A prefix followed by TOTAL represents all suffixes that start with that prefix.
FILLER, TOTAL = b"", b"."

BLOCK_SCHEMA = "bucket long, lang string, words binary, weights binary"

_WEIGHT_TYPE = np.dtype("<i8")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD = re.compile(b"[^%b]+" % re.escape(WHITE_SPACE + PHRASE_DELIMITERS))


@dataclass(frozen=True)
class Suffixes:
    """Encoded suffixes: ``keys`` rows hold a language ID then word IDs; ``weights`` are counts."""

    langs: pa.StringArray
    vocabulary: pa.BinaryArray
    keys: np.ndarray
    weights: np.ndarray

    @classmethod
    def of_batches(cls, batches: tasks.Batches, max_words: int) -> Iterator["Suffixes"]:
        """Apply :meth:`of_texts` to a few megabytes at a time, chunking oversized texts."""
        for docs in tasks.sliced(batches, "text"):
            last_text = docs["text"][-1].as_buffer() if len(docs) else b""
            if len(last_text) <= tasks.SLICE_SIZE:
                yield cls.of_texts(docs, max_words)
                continue
            yield cls.of_texts(docs[:-1], max_words)
            for passage, overlap in _split_passages(
                memoryview(last_text), max_words - 1
            ):
                chunk = {
                    "lang": docs["lang"][-1:],
                    "text": pa.array([passage], pa.string()),
                }
                yield cls.of_texts(pa.record_batch(chunk), max_words, overlap)

    @classmethod
    def of_texts(
        cls, docs: pa.RecordBatch, max_words: int, overlap: int = 0
    ) -> "Suffixes":
        """Count the distinct, ASCII-lowercased suffixes of (``lang``, ``text``) rows.

        The last ``overlap`` words only complete earlier suffixes and do not start new ones.
        """
        words = split_words(pc.ascii_lower(docs["text"]), PHRASE_DELIMITERS)
        langs = docs["lang"].dictionary_encode()
        filler_id = len(words.vocabulary)
        columns = [langs.indices.to_numpy()[words.owners]]
        for offset in range(max_words):
            in_segment = (
                np.append(words.pieces, np.full(offset, -1))[offset:] == words.pieces
            )
            columns.append(np.where(in_segment, np.roll(words.ids, -offset), filler_id))
        vocabulary = pa.concat_arrays([words.vocabulary, pa.array([FILLER, TOTAL])])
        weights = np.ones(len(words.ids) - overlap, int)
        return cls(
            langs.dictionary,
            vocabulary,
            *_sum_weights_by_key([c[: len(weights)] for c in columns], weights)
        )

    @classmethod
    def of_blocks(cls, blocks: pa.RecordBatch) -> "Suffixes":
        """Deserialise the output of :meth:`to_blocks`. Requires at least one block."""
        words = pc.split_pattern(blocks["words"], b" ").flatten().dictionary_encode()
        langs = blocks["lang"].dictionary_encode()
        sizes = block_sizes(blocks)
        columns = np.repeat(langs.indices, sizes), np.reshape(
            words.indices, (sizes.sum(), -1)
        )
        weights = tasks.binary_values(blocks["weights"], _WEIGHT_TYPE)
        return cls(
            langs.dictionary, words.dictionary, np.column_stack(columns), weights
        )

    def to_blocks(self, buckets: np.ndarray) -> pa.RecordBatch:
        """Serialise the rows into one block per bucket and language.

        Rows are grouped by their first word so that the blocks compress well.
        """
        order = np.lexsort([self.keys[:, 1], self.keys[:, 0], buckets])
        keys, buckets = self.keys[order], buckets[order]
        starts = np.flatnonzero(
            np.diff(buckets, prepend=-1) | np.diff(keys[:, 0], prepend=-1)
        )
        offsets = np.append(starts, len(keys))
        words = self.vocabulary.take(keys[:, 1:].ravel())
        word_lists = tasks.as_lists(words, np.diff(offsets) * (keys.shape[1] - 1))
        weights = self.weights[order].astype(_WEIGHT_TYPE, copy=False)
        return pa.record_batch(
            {
                "bucket": buckets[starts],
                "lang": self.langs.take(keys[starts, 0]),
                "words": pc.binary_join(word_lists, b" "),
                "weights": tasks.as_binary(weights, offsets * _WEIGHT_TYPE.itemsize),
            }
        )

    def distinct(self) -> "Suffixes":
        """Merge duplicate rows, summing their weights."""
        return Suffixes(
            self.langs, self.vocabulary, *_sum_weights_by_key(self.keys.T, self.weights)
        )

    def take(self, rows: np.ndarray) -> "Suffixes":
        """Return the selected rows."""
        return replace(self, keys=self.keys[rows], weights=self.weights[rows])

    def with_totals(self, mask: np.ndarray) -> "Suffixes":
        """Add ``TOTAL`` rows for the first ``j`` words of row ``i`` where ``mask[i, j]`` is set."""
        filler_id, total_id = (
            self.vocabulary.index(word).as_py() for word in (FILLER, TOTAL)
        )
        keys = [self.keys]
        weights = [self.weights]
        width = self.keys.shape[1]
        for length, rows in enumerate(mask.T):
            prefixes, counts = _sum_weights_by_key(
                self.keys[rows, : length + 1].T, self.weights[rows]
            )
            sentinels = np.array(
                [total_id] + [filler_id] * (width - length - 2), prefixes.dtype
            )
            keys.append(np.hstack([prefixes, np.tile(sentinels, (len(prefixes), 1))]))
            weights.append(counts)
        return replace(self, keys=np.concatenate(keys), weights=np.concatenate(weights))

    def prefix_hashes(self) -> np.ndarray:
        """Hash each row's language and first ``j`` words into column ``j``, stably across tasks."""
        hashes = [_hash_strings(self.langs)[self.keys[:, 0]]]
        word_hashes = _hash_strings(self.vocabulary)
        for word_ids in self.keys.T[1:]:
            hashes.append(hashes[-1] * _HASH_MULTIPLIER + word_hashes[word_ids])
        return np.stack(hashes).T

    def spell(self, lengths: np.ndarray) -> pa.StringArray:
        """Decode each row's first ``lengths`` words, omitting ``TOTAL``; null if it has fewer."""
        in_prefix = np.arange(self.keys.shape[1] - 1) < lengths[:, None]
        words = self.vocabulary.take(self.keys[:, 1:][in_prefix])
        word_lists = tasks.as_lists(
            pc.if_else(pc.equal(words, FILLER), None, words), lengths
        )
        return pc.ascii_rtrim(
            pc.binary_join(word_lists, b" ").cast(pa.string()), b" " + TOTAL
        )


def block_sizes(blocks: pa.RecordBatch) -> np.ndarray:
    """Return the number of suffixes in each block."""
    return pc.binary_length(blocks["weights"]).to_numpy() // _WEIGHT_TYPE.itemsize


def _split_passages(text: memoryview, overlap: int) -> Iterator[tuple[bytes, int]]:
    """Split a text at word boundaries into passages that overlap by up to ``overlap`` words."""
    start = 0
    while start < len(text):
        next_words = islice(_WORD.finditer(text, start + tasks.SLICE_SIZE), overlap + 1)
        ends = [word.end() for word in next_words] or [len(text)]
        yield bytes(text[start : ends[-1]]), len(ends) - 1
        start = ends[0]


def _sum_weights_by_key(
    columns: Sequence[np.ndarray], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group by ``columns`` and return the distinct keys and their summed weights."""
    names = [str(i) for i in range(len(columns))]
    groups = pa.table([*columns, weights], [*names, "weight"]).group_by(
        names, use_threads=False
    )
    sums = groups.aggregate([("weight", "sum")])
    return (
        np.column_stack([sums[name] for name in names]),
        sums["weight_sum"].to_numpy(),
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))
