"""Compute exact counts of all frequent phrases (n-grams) in a corpus using suffix sorting.

Every word starts a suffix, truncated to the maximum phrase length. Suffixes are hash-partitioned
into buckets by their first word, so all occurrences of a phrase land in the same bucket. Within a
bucket, multikey quicksort counts the frequent prefixes and prunes the rest. Rare phrases, which are
the vast majority, are never materialised as rows.

A *hot* prefix, such as 'the' or 'of the', would cause bucket skew. Its suffixes are routed by one
additional word, and its own count is shuffled as partial aggregates. A document sample is used to
detect hot prefixes and choose the number of buckets. Sampling affects load balance, never counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyglass.llm import tasks
from tallyglass.llm.multikey_quicksort import frequent_prefixes
from tallyglass.llm.suffixes import BLOCK_SCHEMA, Suffixes, block_sizes
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.tables import stage

UNKNOWN_LANGUAGE = "und"

# A task sorts one bucket at a time, using about 200 bytes of memory per suffix.
BUCKET_SUFFIXES = 600_000
BUCKETS_PER_TASK, MAX_TASKS = 8, 2**17

SAMPLED_SHARE = 0.01
MAX_CROWDED_PREFIXES = 2**20


def count_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10
) -> DataFrame:
    """Return (lang, phrase, count) for phrases of up to ``max_words`` with count >= ``min_count``.

    ``docs`` must have ``text`` and ``lang``; other columns are ignored. ASCII letters are
    lower-cased. Words are split on spaces and tabs, and phrases never span a line break or any of
    ``.,;:!?``. Overlapping occurrences and duplicate rows are all counted. The empty phrase holds
    its language's total word count, and a null language becomes 'und'. Null and empty texts are
    ignored, and empty input returns no rows. Very long texts are processed in chunks without
    truncation. The result is staged in the shared directory.
    """
    if min(max_words, min_count) < 1:
        raise ValueError("max_words and min_count must be at least 1")
    lang = F.coalesce(F.make_valid_utf8("lang"), F.lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), tasks.text_or_empty("text").alias("text"))
    routes = Routes.plan(texts, max_words)
    blocks = tasks.map_batches(tasks.use_all_cores(texts), routes.send, BLOCK_SCHEMA)
    partition_id = (F.col("bucket") % routes.task_count).cast("int")
    buckets = blocks.repartitionById(
        routes.task_count, partition_id
    ).sortWithinPartitions("bucket")
    count_buckets = partial(_count_buckets, routes, min_count)
    return stage(
        tasks.map_batches(
            buckets, count_buckets, "lang string, phrase string, count long"
        )
    )


@dataclass(frozen=True)
class Routes:
    """Skew-aware partitioner that hashes each suffix's shortest prefix not in ``crowded``."""

    max_words: int
    bucket_size: int
    bucket_count: int
    task_count: int
    crowded: np.ndarray

    @classmethod
    def plan(cls, texts: DataFrame, max_words: int) -> "Routes":
        """Plan buckets from a sample. A prefix is hot if it fills over 25% of an average bucket."""
        sample = texts.sample(SAMPLED_SHARE, seed=0)
        partial_counts = tasks.map_batches(
            sample, partial(_sightings, max_words), "hash long, count long"
        )
        totals = stage(
            partial_counts.groupBy("hash").agg(F.sum("count").alias("count"))
        )
        sample_size = totals.agg(F.max("count")).first()[0] or 1

        min_buckets = math.ceil(sample_size / SAMPLED_SHARE / BUCKET_SUFFIXES)
        task_count = min(min_buckets // BUCKETS_PER_TASK, MAX_TASKS)
        task_count = max(task_count, get_shuffle_partitions(texts.sparkSession))
        bucket_count = task_count * math.ceil(min_buckets / task_count)
        hot_prefixes = totals.dropna().filter(
            F.col("count") > sample_size // (4 * bucket_count)
        )
        top_prefixes = (
            hot_prefixes.orderBy(F.desc("count"), "hash")
            .limit(MAX_CROWDED_PREFIXES)
            .toArrow()
        )
        hashes = top_prefixes["hash"].to_numpy().view(np.uint64)
        return cls(max_words, BUCKET_SUFFIXES, bucket_count, task_count, hashes)

    def send(self, batches: tasks.Batches) -> tasks.Batches:
        """Convert documents into blocks of suffixes, each assigned to one bucket."""
        for suffixes in Suffixes.of_batches(batches, self.max_words):
            lengths = self.leading_words(suffixes.prefix_hashes())
            suffixes = suffixes.with_totals(
                np.arange(self.max_words) < lengths[:, None]
            )
            hashes = suffixes.prefix_hashes()
            routing_hashes = hashes[np.arange(len(hashes)), self.leading_words(hashes)]
            yield suffixes.to_blocks(
                (routing_hashes >> 16).astype(np.int64) % self.bucket_count
            )

    def leading_words(self, prefix_hashes: np.ndarray) -> np.ndarray:
        """Return the number of leading words in each suffix's routing key."""
        lengths = np.ones(len(prefix_hashes), int)
        hot_hashes = pa.array(self.crowded)
        for length in range(1, self.max_words):
            is_hot = pc.is_in(prefix_hashes[:, length], hot_hashes).to_numpy(
                zero_copy_only=False
            )
            lengths += is_hot & (lengths == length)
        return lengths


def _sightings(max_words: int, batches: tasks.Batches) -> tasks.Batches:
    """Count each slice's distinct suffixes by prefix hash. The null-hash row holds the total."""
    for suffixes in Suffixes.of_batches(batches, max_words):
        hashes = suffixes.prefix_hashes()
        unique_hashes, counts = np.unique(
            hashes[:, 1:-1].view(np.int64), return_counts=True
        )
        yield pa.record_batch({"hash": unique_hashes, "count": counts})
        yield pa.record_batch({"hash": pa.nulls(1, pa.int64()), "count": [len(hashes)]})


def _count_buckets(
    routes: Routes, min_count: int, batches: tasks.Batches
) -> tasks.Batches:
    for _, blocks in groupby(
        _split_by_bucket(batches), lambda batch: batch["bucket"][0]
    ):
        suffixes = _merge_suffixes(blocks, routes.bucket_size)
        keys = suffixes.keys.ravel()
        width = suffixes.keys.shape[1]
        starts = np.arange(0, len(keys), width)
        prefixes = frequent_prefixes(keys, starts, suffixes.weights, width, min_count)
        matches = suffixes.take(prefixes.pointers // width)
        lengths = prefixes.lengths - 1
        columns = (
            matches.langs.take(matches.keys[:, 0]),
            matches.spell(lengths),
            prefixes.counts,
        )
        # A bucket has only a partial count for prefixes shorter than the routing key.
        is_complete = lengths >= routes.leading_words(matches.prefix_hashes())
        yield pa.record_batch([*columns], ["lang", "phrase", "count"]).filter(
            is_complete
        ).drop_null()


def _split_by_bucket(batches: tasks.Batches) -> Iterator[pa.RecordBatch]:
    """Split batches at bucket boundaries. The input must be sorted by bucket."""
    for batch in batches:
        _, starts, sizes = np.unique(
            batch["bucket"], return_index=True, return_counts=True
        )
        yield from map(batch.slice, starts, sizes)


def _merge_suffixes(
    bucket_batches: Iterable[pa.RecordBatch], expected_size: int
) -> Suffixes:
    """Collect a bucket's suffixes, merging duplicates across map tasks whenever the buffer fills."""
    buffer, size, limit = [], 0, 2 * expected_size
    for batch in bucket_batches:
        buffer.append(batch)
        size += block_sizes(batch).sum()
        if size > limit:
            merged = Suffixes.of_blocks(pa.concat_batches(buffer)).distinct()
            size = len(merged.keys)
            buffer = [merged.to_blocks(np.zeros(size, np.int64))]
            limit = max(limit, 2 * size)
    return Suffixes.of_blocks(pa.concat_batches(buffer))
