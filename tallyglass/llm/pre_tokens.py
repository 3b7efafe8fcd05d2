"""Pre-tokenization: splitting texts into the units that byte-level BPE encodes independently."""

import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from tallyglass.llm import tasks
from tallyglass.llm.vocabularies import SPLIT_PATTERN

_CHARACTER_CLASS = r"\\s|\\p\{\w+\}"


@cache
def split_pattern() -> str:
    """Return ``SPLIT_PATTERN`` for the ``re`` module, with character classes expanded to ranges.

    What counts as a letter or digit depends on a library's Unicode version. The ranges come from
    the installed tiktoken, so every executor that receives the pattern matches its splits.
    """
    pattern = SPLIT_PATTERN.replace(r"\S", r"[^\s]")
    bracketed = re.sub(
        rf"(\[.*?\])|{_CHARACTER_CLASS}", lambda m: m[1] or f"[{m[0]}]", pattern
    )
    return re.sub(_CHARACTER_CLASS, lambda m: _character_class_ranges(m[0]), bracketed)


def split_into_runs(texts: pa.Array) -> pa.ListArray:
    """Split texts at the pre-token boundaries that can be detected from ASCII bytes alone.

    Most resulting runs are single words, so the slow split regex is needed only for unseen runs.
    Boundaries fall between a letter and a non-letter, between a visible character and whitespace,
    and before a space that precedes a visible character.
    """
    encoded = texts.cast(pa.binary())
    content = tasks.binary_values(encoded, np.uint8)
    text_starts = tasks.offsets(pc.binary_length(encoded).to_numpy())
    is_visible = (content > 0x20) & (content < 0x7F)
    is_space = content == ord(" ")
    is_letter = (content | 0x20) - ord("a") < 26
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & (~is_letter & (content < 0x80))[1:]
    is_boundary[1:-1] |= is_visible[:-1] & (is_space | (content == ord("\n")))[1:]
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[text_starts] = True
    boundaries = np.flatnonzero(is_boundary)
    runs = tasks.as_binary(content, boundaries).view(pa.string())
    return tasks.as_lists(runs, np.diff(np.searchsorted(boundaries, text_starts)))


@cache
def _character_class_ranges(character_class: str) -> str:
    """Return a class's code point ranges by matching it against all characters with tiktoken."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "sieve", pat_str=character_class, mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.fromiter(
        map(ord, bytes(encoding.encode_ordinary(all_chars)).decode()), int
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
