"""Arithmetic on bit-sliced indexes (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

An unsigned integer column is stored as an array of bitmaps. The first axis is the bit position (LSB
first), the last indexes 64-bit words with one bit per row, and any axes in between index columns.
"""

import numpy as np


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def to_slices(columns: np.ndarray) -> np.ndarray:
    """Convert non-negative integers of shape (attributes, rows) to bit slices."""
    bit_width = max(int(columns.max(initial=0)).bit_length(), 1)
    return np.stack([to_bitmap(columns & (1 << bit) > 0) for bit in range(bit_width)])


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced columns with a ripple-carry adder, processing 64 rows per operation."""
    shorter, longer = sorted((left, right), key=len)
    total = np.zeros((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = total[-1]
    for a, b, out_slice in zip(longer, shorter, total):
        partial_sum = a ^ b
        np.bitwise_xor(partial_sum, carry, out=out_slice)
        carry &= partial_sum
        carry |= np.bitwise_and(a, b, out=partial_sum)
    for a, out_slice in zip(longer[len(shorter) :], total[len(shorter) :]):
        np.bitwise_xor(a, carry, out=out_slice)
        carry &= a
    return total if carry.any() else total[:-1]


def weighted_sums(slices: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute a weighted attribute sum for each row of integer ``weights`` using shift-and-add.

    For a negative weight, its magnitude multiplies the complement, ``2**bit_width - 1 - value``.
    This keeps sums unsigned and adds the same constant offset to every row.
    """
    bit_width, num_attrs, num_words = slices.shape
    operands = np.concatenate(
        [slices, ~slices, np.zeros((bit_width, 1, num_words), np.uint64)], axis=1
    )
    operand_indices = np.arange(num_attrs) + num_attrs * (weights < 0)
    magnitudes = np.abs(weights).view(np.uint64)
    zero = np.zeros((1, len(weights), num_words), np.uint64)
    total = zero[:0]
    for bit in reversed(range(int(magnitudes.max(initial=0)).bit_length())):
        is_set = magnitudes & (1 << bit) > 0
        selected = np.sort(np.where(is_set, operand_indices, 2 * num_attrs))[
            :, : is_set.sum(axis=1).max()
        ]
        total = add(
            np.concatenate([zero, total]),
            _sum_columns(operands.take(selected.T, axis=1)),
        )
    return total


def select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (column, row) indices of the ``k`` largest eligible values in each column.

    Slices are scanned from the most significant bit, marking rows as selected, tied or eliminated.
    Rows still tied at the end have equal values and fill the remaining slots, lowest index first.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in sums[::-1]:
        candidates = selected | (tied & bitmap)
        within_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) <= k
        selected, tied = np.where(within_k, candidates, selected), tied & np.where(
            within_k, ~bitmap, bitmap
        )
    selected, tied = (
        np.unpackbits(b.view(np.uint8), 1, bitorder="little") for b in (selected, tied)
    )
    remaining = k - selected.sum(axis=1, keepdims=True, dtype=int)
    return np.nonzero(
        selected | (tied & (tied.cumsum(axis=1, dtype=np.int32) <= remaining))
    )


def values_at(sums: np.ndarray, columns: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the values at the given (column, row) indices as arbitrary-precision Python ints."""
    bits = (sums[:, columns, rows // 64] >> (rows % 64).astype(np.uint64)) & 1
    return (bits.astype(object) << np.arange(len(bits), dtype=object)[:, None]).sum(
        axis=0
    )


def _sum_columns(columns: np.ndarray) -> np.ndarray:
    """Sum along the second axis using pairwise reduction."""
    total = np.zeros((0, *columns.shape[2:]), np.uint64)
    while count := columns.shape[1]:
        half = count // 2
        if count % 2:
            total = add(total, columns[:, -1])
        columns = add(columns[:, :half], columns[:, half : 2 * half])
    return total
