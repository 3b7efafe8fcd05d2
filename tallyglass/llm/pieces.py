"""Batch encoding of words as integer IDs, computed once per distinct word.

ID sequences are packed into binary strings of little-endian unsigned 32-bit integers, so Arrow can
concatenate them and Spark can store or hash them without per-element processing.
"""

import struct
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyglass.llm.tasks import as_binary, as_lists, binary_values, list_sizes, offsets

ID_TYPE = np.dtype("<u4")

MEMO_BYTES = 48 * 2**20
MEMO_SLOT_BITS = 23

_HASH_FACTORS = np.random.default_rng(0).integers(2**64, size=6, dtype=np.uint64)


class StringCache:
    """Memoizes ``encode_fn`` over strings, using a cache of about ``MEMO_BYTES``.

    The cache is direct-mapped by a hash of each string's prefix, so a whole array can be looked up
    without a Python loop. When the cache is full, the newer half is evicted, because the most
    frequent words tend to be seen first.
    """

    def __init__(self, encode_fn: Callable[[str], Sequence[int]]):
        self._translate = encode_fn
        self._slots = np.zeros(2**MEMO_SLOT_BITS, np.int32)
        self._pieces = pa.array([""])
        self._answers = self._answer(self._pieces)

    def __call__(self, pieces: pa.Array) -> pa.BinaryArray:
        """Return the packed IDs of each piece."""
        pieces = pieces.cast(pa.string())
        slots = _hash_to_slots(pieces)
        entries = self._slots.take(slots)
        is_miss = pc.not_equal(self._pieces.take(entries), pieces).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            misses = pieces.filter(is_miss).dictionary_encode()
            encoded = self._answer(misses.dictionary)
            entries[is_miss] = len(self._pieces) + misses.indices.to_numpy()
            self._pieces = pa.concat_arrays([self._pieces, misses.dictionary])
            self._answers = pa.concat_arrays([self._answers, encoded])
            self._slots[slots[is_miss]] = entries[is_miss]
        packed = self._answers.take(entries)
        self._shrink()
        return packed

    def _answer(self, pieces: pa.Array) -> pa.BinaryArray:
        id_lists = map(self._translate, pieces.to_numpy(zero_copy_only=False))
        return pa.array(list(map(pack_ids, id_lists)), pa.binary())

    def _shrink(self) -> None:
        while (
            self._pieces.nbytes + self._answers.nbytes > MEMO_BYTES
            and len(self._pieces) > 1
        ):
            half = len(self._pieces) // 2
            self._pieces, self._answers = self._pieces[:half], self._answers[:half]
            self._slots[self._slots >= half] = 0


def translate_lists(
    piece_lists: pa.ListArray, encode_fn: Callable[[pa.Array], pa.BinaryArray]
) -> pa.BinaryArray:
    """Concatenate the packed IDs of each list's pieces. ``encode_fn`` gets only distinct pieces."""
    dict_encoded = piece_lists.flatten().dictionary_encode()
    packed = encode_fn(dict_encoded.dictionary).take(dict_encoded.indices)
    return pc.binary_join(as_lists(packed, list_sizes(piece_lists)), b"")


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack IDs into a binary string of little-endian uint32 values."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all IDs and the number of IDs in each binary string."""
    return (
        binary_values(packed, ID_TYPE),
        pc.binary_length(packed).to_numpy() // ID_TYPE.itemsize,
    )


def cut_ids(ids: np.ndarray, sizes: np.ndarray) -> pa.BinaryArray:
    """Split a flat ID array into packed binary strings; the inverse of :func:`unpack_ids`."""
    return as_binary(ids.astype(ID_TYPE, copy=False), offsets(sizes) * ID_TYPE.itemsize)


def _hash_to_slots(pieces: pa.StringArray) -> np.ndarray:
    """Map each piece to a cache slot using a multiply-shift hash of its prefix."""
    width = 4 * len(_HASH_FACTORS)
    prefixes = pc.binary_slice(pc.ascii_rpad(pieces, width).cast(pa.binary()), 0, width)
    words = np.frombuffer(
        prefixes.buffers()[2] or b"", np.uint32, len(pieces) * len(_HASH_FACTORS)
    )
    hashes = words.reshape(-1, len(_HASH_FACTORS)) @ _HASH_FACTORS
    return (hashes >> (64 - MEMO_SLOT_BITS)).astype(np.int64)
