"""Detection and redaction of credentials in text.

Three regexes match common secret formats. A token-efficiency test detects keys in other formats: a
BPE vocabulary is trained on natural language, so it encodes words at about three or more characters
per token, but random strings at two or fewer.
"""

import re
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.llm import tasks
from tallyglass.llm.vocabularies import SPLIT_PATTERN, parse_ranks, read_vocabulary

# Secret kind -> (regex, minimum length of its last group, or of the match if it has no groups).
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
RANDOM = "random"
KINDS = (*PATTERNS, RANDOM)

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MASK = "[REDACTED]"

# Candidates for the token-efficiency test: runs of base64 or base64url characters, plus padding.
CANDIDATE = r"[A-Za-z0-9+/_-]{16,}={0,2}"
MAX_CHARS_PER_TOKEN = 2.0

# Long compound words can also tokenise poorly, so scale down the threshold for word-like strings.
WORD_SHAPE_FACTOR = 0.9

# Strings with fewer distinct characters are separator lines or repetition, however they tokenise.
MIN_DIFFERENT_CHARS = 8

# Allowlist of strings that look random but are public by design.
KNOWN_IDENTIFIERS = {
    "UUID": r"(?:[A-Za-z]+[_-])?[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",
    "ULID": r"0[0-9A-HJKMNP-TV-Z]{25}",
    "MD5 or SHA digest": r"(?:0x)?(?:(?:[0-9A-Fa-f]{8}){4,5}|(?:[0-9A-Fa-f]{32}){2,4})",
    "integrity hash": r"(?:md5|sha1|sha256|sha384|sha512)-.+",
    "bank account": r"[A-Z]{2}[0-9]{2}[A-Z]{0,4}[0-9]{10,26}",
    "number or time": r"[0-9+/_TZ-]+",
}
DIGEST_LABEL = (
    r"""(?i)\b(?:md5|sha-?[0-9]+|checksum|digest|etag|commit)["']?[ :=]+["']?\Z"""
)

# One segment of a word, name or path, delimited by +, /, _ or -.
NAME_PART = r"(?:[A-Z]{0,23}|[A-Z]?[a-z]{1,23}(?:[A-Z][a-z]{2,23})*)[0-9]*"

_PATTERNS = [
    (re.compile(pattern, re.ASCII), min_len) for pattern, min_len in PATTERNS.values()
]
_CANDIDATE = re.compile(CANDIDATE)
_KNOWN_IDENTIFIER = re.compile("|".join(KNOWN_IDENTIFIERS.values()))
_KNOWN_PART = re.compile(f"{NAME_PART}|{KNOWN_IDENTIFIERS['MD5 or SHA digest']}")
_DIGEST_LABEL = re.compile(DIGEST_LABEL)
_LABEL_LOOKBACK_CHARS = 24
_TOKENISE_CHUNK = re.compile(".{1,1024}")

Span = tuple[int, int, int]


def find_secrets(
    docs: DataFrame,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Add a ``secrets`` column with the (kind, start, end) of every secret in the full ``text``.

    Offsets are in code points, ``end`` is exclusive, and a span covers the full regex match. Spans
    are sorted by start, then in ``KINDS`` order. Spans of the same kind never overlap, and no
    ``random`` span is contained in another span. Null and empty texts have no spans. Each row is
    scanned independently, including duplicates. An existing ``secrets`` column is replaced and all
    others are preserved. Empty input gives an empty result.
    """
    scan = partial(_scan, read_vocabulary(vocabulary), max_chars_per_token)
    return_type = "array<struct<kind: string, start: long, end: long>>"
    text = tasks.text_or_empty("text")
    return tasks.with_computed_column(
        tasks.use_all_cores(docs), "secrets", scan, text, return_type
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = MASK,
    vocabulary: str = VOCABULARY,
    max_chars_per_token: float = MAX_CHARS_PER_TOKEN,
) -> DataFrame:
    """Replace the :func:`find_secrets` spans in ``text`` with ``mask``, merging overlapping spans.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    Empty input gives an empty result.
    """
    redact = partial(_redact, read_vocabulary(vocabulary), max_chars_per_token, mask)
    text = F.make_valid_utf8("text")
    return tasks.with_computed_column(
        tasks.use_all_cores(docs), "text", redact, text, "string"
    )


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")


def _scan(ranks: bytes, limit: float, texts: pa.Array) -> pa.Array:
    span_lists = (
        _find_secret_spans(ranks, limit, text) if text else []
        for text in _suspects(texts)
    )
    records = [
        [(KINDS[kind], start, end) for start, kind, end in spans]
        for spans in span_lists
    ]
    return pa.array(
        records, pa.list_(pa.struct({"kind": "str", "start": "i8", "end": "i8"}))
    )


def _redact(ranks: bytes, limit: float, mask: str, texts: pa.Array) -> pa.Array:
    masked = [
        t and mask.join(_text_outside_spans(t, _find_secret_spans(ranks, limit, t)))
        for t in _suspects(texts)
    ]
    return pc.coalesce(pa.array(masked, texts.type), texts)


def _suspects(texts: pa.Array) -> list[str | None]:
    """Prefilter with one fast regex, replacing texts that cannot contain a secret with None.

    Every ``access`` and ``hex`` span also matches ``CANDIDATE``, so two patterns cover all kinds.
    """
    has_match = pc.match_substring_regex(texts, f"{PATTERNS['assign'][0]}|{CANDIDATE}")
    return [
        text.as_py() if matched else None
        for text, matched in zip(texts, has_match.to_pylist())
    ]


def _find_secret_spans(ranks: bytes, limit: float, text: str) -> list[Span]:
    """Return a sorted list of (start, kind index, end) tuples, one per secret."""
    pattern_spans = [
        (match.start(), kind, match.end())
        for kind, (pattern, min_len) in enumerate(_PATTERNS)
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_len
    ]
    candidates = [
        (m.start(), KINDS.index(RANDOM), m.end()) for m in _CANDIDATE.finditer(text)
    ]
    spans, max_end = [], 0
    for start, kind, end in sorted(pattern_spans + candidates):
        if KINDS[kind] == RANDOM:
            is_eligible = end > max_end and not _is_known_non_secret(text, start, end)
            if not (
                is_eligible
                and _has_low_chars_per_token(ranks, limit, text[start:end].rstrip("="))
            ):
                continue
        spans.append((start, kind, end))
        max_end = max(max_end, end)
    return spans


def _is_known_non_secret(text: str, start: int, end: int) -> bool:
    """Return whether a candidate is a known identifier, labelled digest, word, name or path."""
    candidate = text[start:end].rstrip("=")
    is_name = all(map(_KNOWN_PART.fullmatch, re.split("[+/_-]", candidate)))
    has_digest_label = _DIGEST_LABEL.search(
        text, max(start - _LABEL_LOOKBACK_CHARS, 0), start
    )
    return bool(is_name or has_digest_label or _KNOWN_IDENTIFIER.fullmatch(candidate))


def _has_low_chars_per_token(ranks: bytes, limit: float, text: str) -> bool:
    if text.isalpha() and (text[1:].islower() or text.isupper()):
        text = text.lower()
        limit = limit * WORD_SHAPE_FACTOR
    encode = tasks.get_worker_cached(_build_encoding, ranks).encode_ordinary
    token_lists = map(encode, _TOKENISE_CHUNK.findall(text))
    return (
        len(set(text)) >= MIN_DIFFERENT_CHARS
        and len(text) / sum(map(len, token_lists)) < limit
    )


def _text_outside_spans(text: str, spans: list[Span]) -> Iterator[str]:
    """Yield the substrings before, between and after the spans."""
    max_end = 0
    for start, _, end in spans:
        if start >= max_end:
            yield text[max_end:start]
        max_end = max(max_end, end)
    yield text[max_end:]


def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "secrets",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=parse_ranks(ranks),
        special_tokens={},
    )
