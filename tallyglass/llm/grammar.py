"""Re-Pair grammar compression (Larsson and Moffat, 2000) for sequences of token ids."""

import struct
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from tallyglass.llm.pieces import ID_TYPE
from tallyglass.llm.tasks import offsets

# A rule takes about as much space as three symbols and saves one symbol per use.
MIN_USES = 4

# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_SAVING = 0.005

_MAGIC = b"RPG1"
_HEADER = struct.Struct("<4sIIIBB")
_HASH_MULTIPLIER = np.uint32(2654435761)


@dataclass(frozen=True, eq=False)
class Grammar:
    """A grammar-compressed sequence of ids.

    Symbols below ``terminals`` are ids, and symbol ``terminals + r`` expands to ``rules[r]``.
    ``lengths[r]`` is the number of ids that the rule expands to, and ``sequence`` holds the symbols
    that remain after all replacements.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Repeatedly replace frequent pairs with new symbols. Ids must be less than 2**30.

        The classic algorithm replaces one pair at a time, most frequent first. Here, each pass
        replaces all occurrences that do not overlap a more frequent pair.
        """
        terminals = int(ids.max(initial=0)) + 1
        if terminals > 2**30:
            raise ValueError(f"The id {terminals - 1} leaves no room for rules")
        symbols = ids.astype(np.int32)
        rules = np.empty((0, 2), int)
        lengths = np.empty(0, int)
        is_candidate = np.arange(len(ids)) < len(ids) - 1
        while is_candidate.any():
            positions, rule_ids, pairs = _choose_pairs(symbols, is_candidate)
            symbols[positions] = terminals + len(rules) + rule_ids
            rules = np.concatenate([rules, pairs])
            lengths = np.concatenate(
                [lengths, _expanded_lengths(pairs, terminals, lengths).sum(axis=1)]
            )
            is_candidate[positions] = is_candidate[positions + 1]
            keep_mask = np.ones(len(symbols), bool)
            keep_mask[positions + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols.take(keep_indices)
            is_candidate = is_candidate.take(keep_indices)
            if len(positions) < MIN_SAVING * len(symbols):
                break
        return cls(terminals, rules, lengths, symbols)

    def __len__(self) -> int:
        """Return the number of ids in the uncompressed sequence."""
        return int(self._starts[-1])

    def extract(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only symbols that overlap the range."""
        start, stop = max(start, 0), min(stop, len(self))
        if start >= stop:
            return np.empty(0, ID_TYPE)
        ids = np.empty(stop - start, ID_TYPE)
        first = np.searchsorted(self._starts, start, side="right") - 1
        last = np.searchsorted(self._starts, stop)
        symbols = self.sequence[first:last]
        positions = self._starts[first:last] - start
        symbols, positions = self._split_first(symbols, positions)
        symbols = symbols[positions < len(ids)]
        positions = positions[positions < len(ids)]
        lefts, rights = self.rules.T.astype(np.int32, order="C")
        left_lengths = _expanded_lengths(lefts, self.terminals, self.lengths)
        while len(symbols):
            # Nonterminals are placeholders that their left child overwrites in the next iteration.
            ids[positions] = symbols
            to_expand = np.flatnonzero(symbols >= self.terminals)
            rule_ids = symbols.take(to_expand) - self.terminals
            positions = positions.take(to_expand)
            right_starts = positions + left_lengths.take(rule_ids)
            in_range = right_starts < len(ids)
            symbols = np.concatenate(
                [lefts.take(rule_ids), rights.take(rule_ids)[in_range]]
            )
            positions = np.concatenate([positions, right_starts[in_range]])
        return ids

    def to_bytes(self) -> bytes:
        """Serialise as a header followed by bit-packed rules, expansion lengths and sequence."""
        symbol_bits = (self.terminals + len(self.rules)).bit_length()
        length_bits = int(self.lengths.max(initial=0)).bit_length()
        counts = self.terminals, len(self.rules), len(self.sequence)
        return b"".join(
            [
                _HEADER.pack(_MAGIC, *counts, symbol_bits, length_bits),
                _pack_bits(self.rules.ravel(), symbol_bits),
                _pack_bits(self.lengths, length_bits),
                _pack_bits(self.sequence, symbol_bits),
            ]
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> "Grammar":
        """Deserialise a grammar written by :meth:`to_bytes`."""
        magic, terminals, n_rules, n_symbols, symbol_bits, length_bits = (
            _HEADER.unpack_from(data)
        )
        if magic != _MAGIC:
            raise ValueError("These bytes hold no grammar")
        remaining = np.frombuffer(data, np.uint8, offset=_HEADER.size)
        rules, remaining = _unpack_bits(remaining, 2 * n_rules, symbol_bits)
        lengths, remaining = _unpack_bits(remaining, n_rules, length_bits)
        sequence, _ = _unpack_bits(remaining, n_symbols, symbol_bits)
        return cls(terminals, rules.reshape(-1, 2), lengths, sequence)

    @cached_property
    def _starts(self) -> np.ndarray:
        return offsets(_expanded_lengths(self.sequence, self.terminals, self.lengths))

    def _split_first(
        self, symbols: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Partially expand the first symbol and drop the parts before position zero."""
        stack = [(symbols[0], positions[0])]
        while stack[-1][1] < 0:
            symbol, start = stack.pop()
            left, right = self.rules[symbol - self.terminals]
            split = start + (
                1 if left < self.terminals else self.lengths[left - self.terminals]
            )
            stack += [(right, split), (left, start)] if split > 0 else [(right, split)]
        first_symbols, first_positions = zip(*stack)
        return np.append(first_symbols, symbols[1:]), np.append(
            first_positions, positions[1:]
        )


def _choose_pairs(
    symbols: np.ndarray, is_candidate: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the positions to replace in one pass, the rule index for each, and the new rules.

    ``is_candidate`` marks the start of each pair that may be frequent. Rare pairs are permanently
    cleared from it in place, since merging either symbol with its other neighbour can only make the
    pair rarer.
    """
    positions = np.flatnonzero(is_candidate & ~_mark_overlapping_pairs(symbols))
    pair_view = np.ndarray(len(symbols) - 1, np.int64, symbols, strides=symbols.strides)
    codes, pairs = pd.factorize(pair_view[positions], size_hint=len(positions) // 4)
    counts = np.bincount(codes)

    # Break ties pseudo-randomly so that a repeated subsequence shrinks along its whole length.
    shift = 32 - int(counts.max(initial=1)).bit_length()
    tie_break = np.arange(len(pairs), dtype=np.uint32) * _HASH_MULTIPLIER >> (
        32 - shift
    )
    pair_scores = (counts.astype(np.uint32) << shift | tie_break) * (counts >= MIN_USES)
    priority = np.zeros(len(symbols) + 1, np.uint32)
    position_scores = pair_scores.take(codes)
    priority[1:][positions] = position_scores
    is_candidate[positions] = position_scores > 0
    is_peak = (priority[1:-1] > priority[:-2]) & (priority[1:-1] >= priority[2:])

    peaks = np.flatnonzero(is_peak.take(positions))
    positions = positions.take(peaks)
    codes = codes.take(peaks)
    is_frequent = np.bincount(codes, minlength=len(pairs)) >= MIN_USES
    selected = np.flatnonzero(is_frequent.take(codes))
    rule_ids = (np.cumsum(is_frequent, dtype=np.int32) - 1).take(codes.take(selected))
    return (
        positions.take(selected),
        rule_ids,
        pairs[is_frequent].view(np.int32).reshape(-1, 2),
    )


def _mark_overlapping_pairs(symbols: np.ndarray) -> np.ndarray:
    """Mark every second pair in a run of equal symbols, as it overlaps the preceding pair."""
    repeats = np.flatnonzero(symbols[:-1] == symbols[1:])
    run_starts = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-2) > 1, repeats, 0)
    )
    overlaps = np.zeros(len(symbols), bool)
    overlaps[repeats] = (repeats - run_starts) % 2
    return overlaps


def _expanded_lengths(
    symbols: np.ndarray, terminals: int, lengths: np.ndarray
) -> np.ndarray:
    """Return the number of ids that each symbol expands to."""
    return np.append(1, lengths).take(symbols - (terminals - 1), mode="clip")


def _pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack values as one plane per full byte, lowest first, then one per remaining bit."""
    aligned_bits = bit_width - bit_width % 8
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, aligned_bits, 8)]
    planes += [
        np.packbits(values & (1 << bit) > 0) for bit in range(aligned_bits, bit_width)
    ]
    return b"".join(plane.tobytes() for plane in planes)


def _unpack_bits(
    data: np.ndarray, count: int, bit_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the first ``count`` values of ``data`` and return them with the remaining bytes."""
    values = np.zeros(count, np.int32)
    aligned_bits = bit_width - bit_width % 8
    for shift in [*range(0, aligned_bits, 8), *range(aligned_bits, bit_width)]:
        plane, data = np.split(
            data, [count if shift < aligned_bits else (count + 7) // 8]
        )
        digits = plane if shift < aligned_bits else np.unpackbits(plane)[:count]
        values |= digits.astype(np.int32) << shift
    return values, data
