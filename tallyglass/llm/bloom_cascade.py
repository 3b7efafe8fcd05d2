"""Exact set membership using a Bloom filter cascade (Larisch et al., 2017), in pure Spark SQL.

The first filter stores the member keys. The second stores the first filter's false positives, the
third stores the member keys that pass the second, and so on until a filter has no false positives.
For any key seen at build time, the first level that rejects it determines its membership. Lookups
are column expressions over constant bit arrays, so they need no join or shuffle.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.functions.columns import array_literal
from tallyglass.sources.tables import stage

# Limit each filter's false positive rate to 1 / 2 ** MIN_PROBES to keep the cascade short.
MIN_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter stored as 64-bit words, using ``probes`` hash functions."""

    words: list[int]
    probes: int
    seed: int

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, num_negatives: int, seed: int
    ) -> "BloomFilter":
        """Build a filter sized for under ``num_keys`` false positives among ``num_negatives``."""
        probes = max((num_negatives // num_keys).bit_length(), MIN_PROBES)
        empty = cls([0] * math.ceil(num_keys * probes / math.log(2) / 64), probes, seed)
        bits = keys.select(F.explode(empty._bits(F.col("key"))).alias("bit"))
        word = F.expr("bit_or(shiftleft(1L, int(bit % 64)))")
        word_by_index = dict(bits.groupBy(F.shiftright("bit", 6)).agg(word).collect())
        return cls(
            [word_by_index.get(index, 0) for index in range(len(empty.words))],
            probes,
            seed,
        )

    def may_contain(self, key: Column) -> Column:
        """Return true for every inserted key. False positives are possible."""
        words = array_literal(self.words, "long")

        def is_set(bit: Column) -> Column:
            word = F.get(words, F.shiftright(bit, 6).cast("int"))
            return F.getbit(word, (bit % 64).cast("int")) == 1

        return F.forall(self._bits(key), is_set)

    def _bits(self, key: Column) -> Column:
        num_bits = F.lit(64 * len(self.words))
        seed = F.lit(self.seed)
        probes = F.sequence(F.lit(1), F.lit(self.probes))
        return F.transform(
            probes, lambda probe: F.pmod(F.xxhash64(seed, probe, key), num_bits)
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters whose levels alternate between member and non-member keys."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "BloomCascade":
        """Build a cascade that separates ``members`` from the rest of ``universe`` by ``key``.

        ``universe_size`` is an upper bound that only affects the cascade's size: under ten bytes
        per member for any universe below 2**50 keys. The universe is scanned once, and only the
        distinct keys that pass the first filter are shuffled.
        """
        members = members.select("key").dropna()
        if not (num_members := members.count()):
            return cls(())
        levels = [BloomFilter.of(members, num_members, universe_size, seed=0)]
        candidates = (
            universe.select("key").dropna().filter(levels[0].may_contain(F.col("key")))
        )
        labelled = members.withColumn("listed", F.lit(True)).union(
            candidates.select("key", F.lit(False))
        )
        unresolved = stage(labelled.groupBy("key").agg(F.max("listed").alias("listed")))
        while True:
            is_member = len(levels) % 2 == 0
            counts = dict(unresolved.groupBy("listed").count().collect())
            if is_member not in counts:
                return cls(tuple(levels))
            false_positives = unresolved.filter(F.col("listed") == is_member)
            levels.append(
                BloomFilter.of(
                    false_positives,
                    counts[is_member],
                    counts[not is_member],
                    len(levels),
                )
            )
            unresolved = unresolved.filter(levels[-1].may_contain(F.col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether a key is a member. Exact for members and keys in the universe."""
        result = F.when(key.isNull(), False)
        for depth, level in enumerate(self.levels):
            result = result.when(~level.may_contain(key), depth % 2 == 1)
        return result.otherwise(len(self.levels) % 2 == 1)
