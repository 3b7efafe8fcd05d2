"""Vectorised word splitting over the UTF-8 bytes of a batch of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglass.llm import tasks

WHITE_SPACE = b" \t\n\x0b\x0c\r"


class Words(NamedTuple):
    """The words of a batch of texts, in order, as indices into a batch-local ``vocabulary``.

    ``owners`` holds each word's text index. Words in the same segment share a value in ``pieces``.
    """

    vocabulary: pa.BinaryArray
    ids: np.ndarray
    owners: np.ndarray
    pieces: np.ndarray


def split_words(texts: pa.Array, delimiters: bytes = b"") -> Words:
    """Split texts into words on ASCII whitespace and ``delimiters``.

    A segment ends at a delimiter, a line feed or the end of a text.
    """
    terminated = pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b"\n")
    content = tasks.binary_values(terminated, np.uint8)
    in_word = ~_is_in_byte_set(content, WHITE_SPACE + delimiters)
    starts, stops = np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T
    encoded = tasks.as_binary(
        content[in_word], tasks.offsets(stops - starts)
    ).dictionary_encode()

    def count_preceding_boundaries(offsets: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.searchsorted(starts, offsets), minlength=len(starts) + 1
        ).cumsum()[:-1]

    text_ids = count_preceding_boundaries(
        tasks.offsets(pc.binary_length(terminated).to_numpy())[1:]
    )
    segment_ids = count_preceding_boundaries(
        np.flatnonzero(_is_in_byte_set(content, b"\n" + delimiters))
    )
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_ids, segment_ids)


def _is_in_byte_set(content: np.ndarray, byte_set: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_set))[content]
