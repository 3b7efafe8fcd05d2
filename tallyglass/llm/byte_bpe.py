"""Byte-level BPE encoding and decoding by the ranks of a ``.tiktoken`` file.

Text is cut into pre-tokens, and each distinct one is looked up in two tiers. A minimal perfect hash
finds those that are a token as a whole. The others start as a linked list of single bytes, and a
heap merges the neighbours of lowest rank, leftmost first, in O(n log n) however long they are.
"""

import re
from array import array
from functools import lru_cache, partial
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm import tasks
from tallyglass.llm.compact_heap import CompactHeap
from tallyglass.llm.perfect_hash import PerfectHash
from tallyglass.llm.pieces import StringCache, translate_lists, unpack_ids
from tallyglass.llm.pre_tokens import split_into_runs, split_pattern
from tallyglass.llm.vocabularies import parse_ranks, read_vocabulary

VOCABULARY = "byte_bpe_multi_50k.tiktoken"

# Longer pre-tokens are merged in typed arrays, which are smaller than lists but slower to set up.
LONG_PIECE_BYTES = 2**14


def encode(docs: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """Add ``ids``, the tokens of each row's whole ``text``, without special tokens.

    Null and empty texts give no ids. Rows are encoded one by one, repeated or not, and keep all
    columns but an earlier ``ids``. An empty table stays empty. A very long word costs its worker
    about 35 bytes of memory for each of its own.
    """
    function = partial(_encode, read_vocabulary(vocabulary), split_pattern())
    text = tasks.text_or_empty("text")
    return tasks.with_computed_column(
        tasks.use_all_cores(docs), "ids", function, text, "array<int>"
    )


def decode(rows: DataFrame, vocabulary: str = VOCABULARY) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for, or replace that column.

    It is null if the list is null or holds a null or an id that the vocabulary lacks.
    """
    function = partial(_decode, read_vocabulary(vocabulary))
    return tasks.with_computed_column(rows, "decoded", function, F.col("ids"), "binary")


class Encoder:
    """Encodes arrays of texts inside a task. The vocabulary must hold every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        self._ranks = ranks
        self._slot = PerfectHash.of(ranks).slot
        self._tokens = sorted(ranks.items(), key=lambda token: self._slot(token[0]))
        self._split = re.compile(pattern).findall
        self._memo = StringCache(self._encode_run)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text."""
        ids, sizes = unpack_ids(translate_lists(split_into_runs(texts), self._memo))
        return tasks.as_lists(ids.astype(np.int32), sizes)

    def _encode_run(self, run: str) -> list[int]:
        ids = []
        for piece in map(str.encode, self._split(run)):
            token, rank = self._tokens[self._slot(piece)]
            ids += [rank] if token == piece else self._merge(piece)
        return ids

    def _merge(self, piece: bytes) -> list[int]:
        """A part goes by its first byte; ``ends`` and ``previous`` link it to its neighbours.

        A heap entry is one number, ``rank * size + start``. It is stale unless ``pair_ranks`` still
        has that rank for the part at ``start`` joined with the next; -1 means that it has none.
        """
        rank_of, size = self._ranks.get, len(piece)
        numbers = list
        heap = []
        push = heappush
        pop = heappop
        if size > LONG_PIECE_BYTES:
            numbers = partial(array, "i")
            heap = CompactHeap(size)
            push, pop = CompactHeap.push, CompactHeap.pop
        ends = numbers(range(1, size + 1))
        previous = numbers(range(-1, size))
        pair_ranks = numbers([-1]) * size
        for start in range(size - 1):
            rank = pair_ranks[start] = rank_of(piece[start : start + 2], -1)
            if rank >= 0:
                push(heap, rank * size + start)
        while heap:
            rank, start = divmod(pop(heap), size)
            if pair_ranks[start] != rank:
                continue
            middle = ends[start]
            end = ends[start] = ends[middle]
            ends[middle], pair_ranks[middle], previous[end] = 0, -1, start
            rank = pair_ranks[start] = (
                rank_of(piece[start : ends[end]], -1) if end < size else -1
            )
            if rank >= 0:
                push(heap, rank * size + start)
            if start:
                before = previous[start]
                rank = pair_ranks[before] = rank_of(piece[before:end], -1)
                if rank >= 0:
                    push(heap, rank * size + before)
        return [self._ranks[piece[start:end]] for start, end in enumerate(ends) if end]


def _encode(ranks: bytes, pattern: str, texts: pa.Array) -> pa.ListArray:
    return tasks.get_worker_cached(_build_encoder, ranks, pattern).encode(texts)


def _decode(ranks: bytes, lists: pa.ListArray) -> pa.Array:
    known_ids, tokens = _tokens_by_id(ranks)
    found = tokens.take(pc.index_in(lists.flatten(), known_ids))
    joined = pc.binary_join(tasks.as_lists(found, tasks.list_sizes(lists)), b"")
    return pc.if_else(lists.is_valid(), joined, None)


def _build_encoder(ranks: bytes, pattern: str) -> Encoder:
    return Encoder(parse_ranks(ranks), pattern)


@lru_cache(maxsize=1)
def _tokens_by_id(ranks: bytes) -> tuple[pa.Array, pa.Array]:
    parsed = parse_ranks(ranks)
    return pa.array(parsed.values(), pa.int32()), pa.array(parsed.keys(), pa.binary())
