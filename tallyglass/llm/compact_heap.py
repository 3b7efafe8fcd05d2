"""A min-heap that uses 4 bytes per entry, compared with 40 for a list of Python integers."""

from array import array
from heapq import heappop, heappush

import numpy as np


class CompactHeap:
    """Min-heap of ``rank * size + position`` entries, for few ranks and a ``size`` up to 2**31.

    Only the ranks are stored in a binary heap. Each has an array of positions, which is sorted
    lazily on pop. This is fast as long as a rank gets no new entries while it is being drained.
    """

    def __init__(self, size: int):
        self._size = size
        self._ranks: list[int] = []
        self._positions: dict[int, array] = {}
        self._unsorted: set[int] = set()

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def push(self, entry: int) -> None:
        """Add an entry."""
        rank, position = divmod(entry, self._size)
        if rank in self._positions:
            self._positions[rank].append(position)
            self._unsorted.add(rank)
        else:
            self._positions[rank] = array("i", [position])
            heappush(self._ranks, rank)

    def pop(self) -> int:
        """Remove and return the smallest entry."""
        rank = self._ranks[0]
        positions = self._positions[rank]
        if rank in self._unsorted:
            self._unsorted.remove(rank)
            np.frombuffer(positions, np.intc).sort()
            positions.reverse()
        position = positions.pop()
        if not positions:
            del self._positions[heappop(self._ranks)]
        return rank * self._size + position
