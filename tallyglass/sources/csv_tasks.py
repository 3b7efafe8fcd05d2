"""Executor-side code for the byte-range CSV reader.

Each task receives the lines of one byte range in order. A line terminates a record unless it ends
inside quotes. A quote only opens a value at the start of a field, so the one in ``12" cut`` is a
literal. Each line therefore preserves the quote state, toggles it or resets it to a fixed value,
and accumulating these transitions gives the state after every line.

This module is pickled with the tasks, so it may import only the standard library, NumPy and Arrow.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv

Batches = Iterator[pa.RecordBatch]

SURVEY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "starts_inside": pa.bool_(),
        "ends_inside": pa.bool_(),
        "lines": pa.int64(),
        "records": pa.int64(),
        "head": pa.binary(),
        "tail": pa.binary(),
        "tail_line": pa.int64(),
    }
)

_IN_QUOTES = '[^"]*(?:""[^"]*)*'
_TO_COMMA = '(?:[^",][^,]*)?,'
_LEFT_OPEN = f'(?:(?:"{_IN_QUOTES}")?{_TO_COMMA})*"{_IN_QUOTES}'

# Patterns for lines that end inside quotes, when starting outside and inside quotes respectively.
_ENDING_INSIDE = _LEFT_OPEN, f'{_IN_QUOTES}(?:"{_TO_COMMA}{_LEFT_OPEN})?'

# Arrow and Spark parse well-formed ("tidy") fields identically. A malformed ("loose") field has
# text after its closing quote, or a bare CR.
_TIDY_FIELD = rf'(?:(?:"{_IN_QUOTES}"|[^",\r\n][^,\r\n]*)?(?:,|\r?\n))'
_LOOSE_FIELD = rf'(?P<quoted>"{_IN_QUOTES}")?(?!")(?P<rest>[^,\n]*?)(?P<end>,|\r?\n)'
_FIELDS = re.compile(f"{_TIDY_FIELD}{{1,1000}}|{_LOOSE_FIELD}".encode())


class RangeStart(NamedTuple):
    """The quote state, record number and line number at the start of a byte range.

    ``header_no`` is the record number assigned to the file's header.
    """

    starts_inside: bool
    header_no: int
    record_no: int
    line_no: int
    line_count: int


@dataclass
class _RangeScan:
    """Scan summary of a byte range, assuming the initial quote state ``starts_inside``.

    ``records`` counts the records that end in the range. ``head`` is the fragment that completes a
    record from an earlier range, and ``tail`` is the fragment of a record that ends in a later
    range. Either is None if it exceeded the size limit.
    """

    starts_inside: bool
    ends_inside: bool
    lines: int = 0
    records: int = 0
    head: bytes | None = b""
    tail: bytes | None = b""
    tail_line: int = 0

    def take(self, lines: pa.BinaryArray, quoting: "_Quoting", edge_bytes: int) -> None:
        ends_in_quotes = quoting.inside_after(self.ends_inside)
        ends, is_record = _find_record_ends(lines, ~ends_in_quotes)
        trailing_lines = lines
        if len(ends):
            if self.starts_inside and not self.records:
                self.head = _extend_fragment(self.tail, lines[: ends[0]], edge_bytes)
            self.tail, self.tail_line, trailing_lines = (
                b"",
                self.lines + ends[-1],
                lines[ends[-1] :],
            )
        self.tail = _extend_fragment(self.tail, trailing_lines, edge_bytes)
        self.lines += len(lines)
        self.records += is_record.sum()
        self.ends_inside = bool(ends_in_quotes[-1])


class _Quoting:
    """Cumulative quote state transitions for a sequence of lines."""

    def __init__(self, lines: pa.BinaryArray):
        from_outside, from_inside = (
            _matches(lines, pattern) for pattern in _ENDING_INSIDE
        )
        resets_state = from_outside == from_inside
        self._is_swapped = np.logical_xor.accumulate(from_outside & ~from_inside)
        self._settled_states = (from_outside ^ self._is_swapped)[resets_state]
        self._times_settled = resets_state.cumsum()

    def inside_after(self, starts_inside: bool) -> np.ndarray:
        """Return whether each line ends inside quotes, given the initial quote state."""
        last_reset_state = np.append(starts_inside, self._settled_states)[
            self._times_settled
        ]
        return last_reset_state ^ self._is_swapped


def survey_range(edge_bytes: int, batches: Batches) -> Batches:
    """Scan a range under both initial quote states, as the actual one depends on earlier ranges."""
    origin, chunks = _open_range(batches)
    scans = [_RangeScan(in_quotes, in_quotes) for in_quotes in (False, True)]
    for lines in chunks:
        quoting = _Quoting(lines)
        for scan in scans:
            scan.take(lines, quoting, edge_bytes)
    if origin:
        yield pa.RecordBatch.from_pylist(
            [origin | asdict(scan) for scan in scans], SURVEY_SCHEMA
        )


def read_range(
    names: Sequence[str], places: Mapping[tuple, RangeStart], batches: Batches
) -> Batches:
    """Parse the records that are fully contained in a range."""
    origin, chunks = _open_range(batches)
    if not origin:
        return
    range_start = places[origin["file"], origin["start"]]
    in_quotes = in_head = range_start.starts_inside
    record_no = range_start.record_no
    record_line = range_start.line_no
    line_no = range_start.line_no
    buffer = []
    for lines in chunks:
        ends_in_quotes = _Quoting(lines).inside_after(in_quotes)
        ends, is_record = _find_record_ends(lines, ~ends_in_quotes)
        if len(ends):
            line_nos = np.append(record_line, line_no + ends[:-1])[is_record]
            record_nos = record_no + np.arange(len(line_nos))
            contained = slice(int(in_head), None)
            parts = (
                [lines[ends[0] : ends[-1]]] if in_head else [*buffer, lines[: ends[-1]]]
            )
            yield from _parse_records(
                names,
                parts,
                record_nos[contained],
                line_nos[contained],
                range_start.header_no,
            )
            record_no = record_no + len(line_nos)
            record_line = line_no + ends[-1]
            buffer, in_head = [lines[ends[-1] :]], False
        else:
            buffer.append(lines)
        in_quotes = ends_in_quotes[-1]
        line_no = line_no + len(lines)
    if line_no != range_start.line_no + range_start.line_count:
        raise RuntimeError(f"{origin['file']} changed while it was being read")


def read_stitched(names: Sequence[str], batches: Batches) -> Batches:
    """Parse records reassembled from the boundary fragments of multiple ranges."""
    for batch in batches:
        positions = (
            batch[name].to_numpy() for name in ("record_no", "line_no", "header_no")
        )
        yield from _parse_records(names, [batch["text"]], *positions)


def _open_range(batches: Batches) -> tuple[dict | None, Iterator[pa.BinaryArray]]:
    """Return the range's file and offset, taken from its first row, and its batches of lines."""
    first_batch = next(batches, None)
    if first_batch is None:
        return None, iter(())
    return first_batch["origin"][0].as_py(), (
        batch["line"] for batch in chain([first_batch], batches)
    )


def _matches(texts: pa.BinaryArray, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, rf"\A{pattern}\z").to_numpy(
        zero_copy_only=False
    )


def _find_record_ends(
    lines: pa.BinaryArray, is_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index after each line that ends outside quotes, and a mask of non-blank ones."""
    is_blank = pc.or_(pc.equal(lines, b""), pc.equal(lines, b"\r")).to_numpy(
        zero_copy_only=False
    )
    return np.flatnonzero(is_end) + 1, ~is_blank[is_end]


def _join_lines(lines: pa.BinaryArray) -> bytes:
    return b"\n".join([*lines.to_numpy(zero_copy_only=False), b""])


def _extend_fragment(
    fragment: bytes | None, lines: pa.BinaryArray, max_bytes: int
) -> bytes | None:
    return (
        None
        if fragment is None
        or len(extended := fragment + _join_lines(lines)) > max_bytes
        else extended
    )


def _normalize_quoting(records: bytes) -> bytes:
    """Requote malformed fields in complete records so that Arrow parses them as Spark would."""

    def normalize_field(match: re.Match) -> bytes:
        if match["end"] is None:
            return match[0]
        quoted, rest, end = match.groups(b"")
        if quoted and max(rest) <= ord(" "):
            return quoted + end
        prefix = b'""%b"' % quoted if quoted else b'"'
        return prefix + rest.replace(b'"', b'""') + b'"' + end

    is_well_formed = _matches(
        pa.array([records], pa.large_binary()), f"{_TIDY_FIELD}*"
    )[0]
    return records if is_well_formed else _FIELDS.sub(normalize_field, records)


def _parse_records(
    names: Sequence[str],
    parts: Sequence[pa.BinaryArray],
    record_nos: np.ndarray,
    line_nos: np.ndarray,
    header_no: np.ndarray | int,
) -> Batches:
    """Parse complete records into numbered rows of raw fields, validating and dropping headers."""
    if not len(record_nos):
        return
    # Prepend a blank line so Arrow does not strip leading bytes that look like a byte order mark.
    text = _normalize_quoting(b"".join([b"\n", *map(_join_lines, parts)]))
    fields = [f"_{i}" for i in range(len(names))]
    error_prefix = f"Malformed CSV between lines {line_nos.min()} and {line_nos.max()}"
    try:
        table = csv.read_csv(
            pa.BufferReader(text),
            csv.ReadOptions(
                use_threads=False, block_size=len(text), column_names=fields
            ),
            csv.ParseOptions(newlines_in_values=True),
            csv.ConvertOptions(
                column_types=dict.fromkeys(fields, pa.binary()),
                null_values=[""],
                strings_can_be_null=True,
                quoted_strings_can_be_null=False,
            ),
        )
    except pa.ArrowInvalid as error:
        raise ValueError(f"{error_prefix}: {error}") from None
    is_header = record_nos == header_no
    for header in table.filter(is_header).to_pylist():
        header_names = [
            (name or b"_c%d" % i).decode() for i, name in enumerate(header.values())
        ]
        if [*map(str.lower, header_names)] != [*map(str.lower, names)]:
            raise ValueError(
                f"The CSV header does not conform to {[*names]}: {header_names}"
            )
    numbered_table = pa.table(
        [record_nos, line_nos, *table.columns], ["record_no", "line_no", *fields]
    )
    yield from numbered_table.filter(~is_header).to_batches()
