"""Tokenizer file loading and text encoding with the ``tokenizers`` library.

Files are read on the driver and serialised with the tasks, so executors need no local copy. Each
Python worker parses a file once.
"""

import base64
import json
import os
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tallyglass.llm.pieces import StringCache, pack_ids, translate_lists
from tallyglass.llm.tasks import get_worker_cached

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Pre-tokenization pattern used with the ranks of a .tiktoken file.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A plain word consists of Latin-1 letters, which are unchanged by Unicode normalisation, followed
# by optional punctuation.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
MARKS = string.punctuation

# Pattern for tokenizers that split text into letter runs, single digits and punctuation runs.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"

# Normalizer and pre-tokenizer steps, with their required settings, that allow per-word encoding.
WORD_BY_WORD_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
]

_IN_OR_ACROSS_WORDS = re.compile(rf"\A[{LETTERS}]*[{re.escape(MARKS)}]*\Z|\s")
_LOWER_CASE_WORD = re.compile(f"[{LETTERS.lower()}]+")


def read_vocabulary(path: str) -> bytes:
    """Read a tokenizer file. A bare file name is resolved against ``$TOKENIZER_DIR``."""
    base_dir = (
        "" if os.path.dirname(path) else os.environ.get(TOKENIZER_DIR_ENV_VAR, "")
    )
    return Path(base_dir, path).read_bytes()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a ``.tiktoken`` file into a token-to-rank mapping. Ranks are also the token ids."""
    lines = filter(None, map(bytes.split, content.splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode_documents(
    tokenizer_json: bytes, eos_id: int, texts: pa.Array
) -> pa.BinaryArray:
    """Encode each text as packed token ids with the given tokenizer and append ``eos_id``."""
    encoded = get_worker_cached(TextEncoder, tokenizer_json).encode(texts)
    return pc.binary_join_element_wise(encoded, pack_ids([eos_id]), b"")


class TextEncoder:
    """Encodes like ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated and unpadded.

    A tokenizer that lowercases and drops whitespace encodes a word the same way in any context, so
    results are cached per word, which is about ten times faster. The tokenizer config determines
    whether this is safe; otherwise whole texts are encoded.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._model = self._tokenizer.model
        pre_tokenize = ByteLevel(
            add_prefix_space=False, use_regex=False
        ).pre_tokenize_str
        self._byte_spelling = {
            ord(letter): pre_tokenize(letter)[0][0] for letter in LETTERS
        }
        self._memo = StringCache(self._encode_piece)
        self.by_word = _encodes_by_word(json.loads(tokenizer_json))

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the packed token ids of each text."""
        if self.by_word:
            return self._encode_by_word(texts)
        return pa.array(
            [pack_ids(self._encode(text)) for text in texts.to_pylist()], pa.binary()
        )

    def _passes_probe(self) -> bool:
        return self._encode_by_word(pa.array([_PROBE]))[0].as_py() == pack_ids(
            self._encode(_PROBE)
        )

    def _encode_by_word(self, texts: pa.Array) -> pa.BinaryArray:
        return translate_lists(pc.ascii_split_whitespace(texts), self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.BinaryArray:
        """Encode plain words as stem plus punctuation, so 'Cat,' and 'cat' share a cache entry."""
        is_plain = pc.match_substring_regex(words, f"^[{LETTERS}]+[[:punct:]]*$")
        stems = pc.if_else(is_plain, pc.utf8_lower(pc.ascii_rtrim(words, MARKS)), words)
        punctuation = pc.if_else(
            is_plain, pc.utf8_ltrim(words, LETTERS), ""
        ).dictionary_encode()
        punctuation_ids = self._memo(punctuation.dictionary).take(punctuation.indices)
        return pc.binary_join_element_wise(self._memo(stems), punctuation_ids, b"")

    def _encode_piece(self, piece: str) -> list[int]:
        """Encode one piece. Lowercase words need no normalisation or splitting, so skip both."""
        if not _LOWER_CASE_WORD.fullmatch(piece):
            return self._encode(piece)
        byte_level_piece = (
            piece if piece.isascii() else piece.translate(self._byte_spelling)
        )
        return [token.id for token in self._model.tokenize(byte_level_piece)]

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _encodes_by_word(config: dict) -> bool:
    """Check whether a tokenizer supports per-word encoding.

    It must have exactly the ``WORD_BY_WORD_STEPS``, no dropout, and no added token that per-word
    encoding would split or miss.
    """
    section_keys = {"normalizer": "normalizers", "pre_tokenizer": "pretokenizers"}
    step_lists = (
        (config[section] or {}).get(key, []) for section, key in section_keys.items()
    )
    steps = [step for step_list in step_lists for step in step_list]
    return (
        len(steps) == len(WORD_BY_WORD_STEPS)
        and all(
            step | expected == step for step, expected in zip(steps, WORD_BY_WORD_STEPS)
        )
        and not config["model"].get("dropout")
        and not any(
            _IN_OR_ACROSS_WORDS.search(t["content"]) for t in config["added_tokens"]
        )
    )
