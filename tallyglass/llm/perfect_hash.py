"""Minimal perfect hashing via hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from itertools import count

from xxhash import xxh64_intdigest


@dataclass(frozen=True)
class PerfectHash:
    """Map ``n`` known keys to distinct slots 0 to ``n - 1``. Unknown keys get an arbitrary slot.

    The first hash selects a bucket. The bucket's entry is the seed for a second hash that maps all
    its keys to free slots. A single-key bucket stores the bitwise complement of the slot instead.
    """

    entries: tuple[int, ...]

    @classmethod
    def of(cls, keys: Collection[bytes]) -> "PerfectHash":
        """Build a perfect hash for a non-empty collection of keys.

        The largest buckets are placed first, while most slots are still free.
        """
        keys = set(keys)
        buckets = defaultdict(list)
        for key in keys:
            buckets[xxh64_intdigest(key) % len(keys)].append(key)
        entries = [0] * len(keys)
        free_slots = set(range(len(keys)))
        for bucket, bucket_keys in sorted(
            buckets.items(), key=lambda item: (-len(item[1]), item[0])
        ):
            if len(bucket_keys) == 1:
                entries[bucket] = ~free_slots.pop()
                continue
            for seed in count(1):
                slots = {xxh64_intdigest(key, seed) % len(keys) for key in bucket_keys}
                if len(slots) == len(bucket_keys) and slots <= free_slots:
                    break
            entries[bucket] = seed
            free_slots -= slots
        return cls(tuple(entries))

    def slot(self, key: bytes) -> int:
        """Return the slot for ``key``. An unknown key collides with one of the known keys."""
        size = len(self.entries)
        entry = self.entries[xxh64_intdigest(key) % size]
        return ~entry if entry < 0 else xxh64_intdigest(key, entry) % size
