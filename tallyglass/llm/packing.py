"""Pack documents into as few training sequences as possible using minimum bin slack.

Minimum bin slack (Gupta and Ho, 1999) fills one bin at a time with the combination of remaining
pieces that leaves the least space. Pieces of equal length are interchangeable, so the search only
needs counts per length, and a combination stays optimal until one of its lengths runs short. The
whole corpus can therefore be planned from a histogram with at most ``capacity`` entries. Spark
ranks the pieces within each length, and the rank determines each piece's position in the plan.
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyglass.llm import tasks
from tallyglass.llm.pieces import cut_ids, unpack_ids
from tallyglass.llm.vocabularies import encode_documents, read_vocabulary
from tallyglass.operators.running import RunningSum, with_running_sums
from tallyglass.operators.skew import Lookup
from tallyglass.session import get_shuffle_partitions
from tallyglass.sources.tables import stage

CAPACITY = 2048

# Target number of tokens per task when sorting pieces into sequence order.
TOKENS_PER_TASK = 2**25

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_SLOT_COLUMNS = [
    "slot_length",
    "first_number",
    "pieces",
    "per_sequence",
    "first_sequence",
    "first_offset",
]


def split_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) into pieces: (doc_id, piece, start, length, ids).

    Each document is encoded with a ``tokenizers`` file and terminated by ``end_id``, so null or
    empty text yields one token. Only documents longer than ``capacity`` are split, into full pieces
    and a remainder. ``ids`` holds little-endian unsigned 32-bit integers. Every row produces its
    own pieces, even if its id is null or duplicated. Other columns are ignored.
    """
    split_batches = partial(
        _tokenise_and_split, read_vocabulary(tokenizer), end_id, capacity
    )
    return tasks.map_batches(_texts(docs), split_batches, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to ``pieces`` (doc_id, piece, length).

    Sequences are numbered from 0 and filled without gaps. Pieces of equal length are assigned in
    (doc_id, piece) order, and duplicate rows get separate positions. Both columns are null if the
    length is null or outside 1 to ``capacity``. Existing columns with these names are replaced and
    all others are preserved. Empty input returns no rows.
    """
    pieces = pieces.drop("sequence_id", "offset")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length")).alias(
        "length"
    )
    keyed = pieces.select(
        valid_length, "doc_id", "piece", tasks.row_as_struct(pieces).alias("row")
    )
    running_count = RunningSum("pieces", F.lit(1), group_keys=1)
    numbered = with_running_sums(
        keyed, ["length", "doc_id", "piece"], [running_count], wide_rows=True
    )
    histogram = dict(
        numbered.dropna(subset="length").groupBy("length").count().collect()
    )
    return _place(numbered, F.col(running_count.before), plan_bins(histogram, capacity))


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Combine :func:`split_documents` and :func:`pack_pieces`, sorting by sequence and offset.

    The packing plan is the same, but pieces of equal length are assigned in input order. Each task
    numbers its pieces locally, and only the per-task counts by length are aggregated. As long as
    those are small enough to broadcast, token ids are shuffled once, directly to the partition
    that writes their sequence.
    """
    split_batches = partial(
        _tokenise_and_split, read_vocabulary(tokenizer), end_id, capacity
    )

    # Fuse both steps, since each additional mapped function would need its own Python worker.
    def split_and_number(batches: tasks.Batches) -> tasks.Batches:
        return _number_pieces_in_partition(capacity, split_batches(batches))

    numbered = tasks.map_batches(
        _texts(docs), split_and_number, f"{_PIECE_SCHEMA}, task int, nth long"
    )
    staged = stage(numbered)
    keys = ["length", "task"]
    running_count = RunningSum("pieces", F.col("count"), group_keys=1)
    counts = staged.groupBy(keys).count()
    rank_offsets = Lookup.of(
        with_running_sums(counts, keys, [running_count]).drop("count"), keys
    )
    histogram = dict(
        rank_offsets.table.select("length", running_count.total).distinct().collect()
    )
    rank = F.col(running_count.before) + F.col("nth")
    keyed = staged.select(
        *keys, "nth", tasks.row_as_struct(staged.drop("task", "nth")).alias("row")
    )
    combinations = list(plan_bins(histogram, capacity))
    packed = _place(rank_offsets.join_to(keyed), rank, combinations)

    sequence_count = sum(bin_count for _, bin_count in combinations)
    task_count = max(
        sequence_count * capacity // TOKENS_PER_TASK,
        get_shuffle_partitions(docs.sparkSession),
    )
    partition_id = F.expr(f"int(sequence_id div {sequence_count // task_count + 1})")
    return packed.repartitionById(task_count, partition_id).sortWithinPartitions(
        "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids``, plus piece doc_ids and lengths for masking.

    An unassigned piece fails the job to prevent silent data loss. Empty input returns no rows.
    """
    unassigned_error = F.raise_error(
        F.format_string("A piece of document %s has no place", "doc_id")
    )
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy(F.coalesce("sequence_id", unassigned_error).alias("sequence_id"))
        .agg(sorted_pieces.alias("pieces"))
        .select("sequence_id", ids, "pieces.doc_id", "pieces.length")
        .toDF("sequence_id", "ids", "doc_ids", "lengths")
    )


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield (combination of lengths, bin count) pairs in order of increasing slack.

    Each combination at least halves the remaining count of one of its lengths and leaves too few
    for another such bin, so the number of combinations is bounded by the capacity alone. There are
    typically one or two per distinct length.
    """
    remaining = {
        length: histogram[length] for length in sorted(histogram, reverse=True)
    }
    while remaining:
        combination = find_min_slack_combination(remaining, capacity)
        bin_count = min(
            remaining[length] // copies for length, copies in combination.items()
        )
        for length, copies in combination.items():
            remaining[length] -= bin_count * copies
            if not remaining[length]:
                del remaining[length]
        yield combination, bin_count


def find_min_slack_combination(available: Mapping[int, int], capacity: int) -> Counter:
    """Return the combination with the least slack, breaking ties in favour of longer pieces.

    ``available`` maps lengths to piece counts, longest first. Long pieces take priority because
    they are the hardest to place later. The longest piece is usually part of an exact fit, which
    a smaller search checks first.
    """
    longest = next(iter(available))
    remaining_capacity = capacity - longest
    other_pieces = _subset_sum(
        {**available, longest: available[longest] - 1}, remaining_capacity
    )
    if sum(other_pieces.elements()) == remaining_capacity:
        return other_pieces + Counter([longest])
    return _subset_sum(available, capacity)


def _subset_sum(available: Mapping[int, int], capacity: int) -> Counter:
    """Solve bounded subset sum with a bitset, where bit ``s`` is set if sum ``s`` is reachable."""
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in reversed(available.items()):
        if length > capacity:
            break
        history.append((length, count, reachable))
        while (
            count
            and (expanded := (reachable | reachable << length) & capacity_mask)
            != reachable
        ):
            reachable, count = expanded, count - 1
    remaining = reachable.bit_length() - 1
    combination = Counter()
    while remaining:
        length, count, prev_reachable = history.pop()
        copies = min(count, remaining // length)
        while copies and not (prev_reachable >> (remaining - copies * length)) & 1:
            copies -= 1
        if copies:
            combination[length], remaining = copies, remaining - copies * length
    return combination


def _texts(docs: DataFrame) -> DataFrame:
    texts = docs.select(
        F.col("doc_id").cast("long"), tasks.text_or_empty("text").alias("text")
    )
    return tasks.use_all_cores(texts)


def _number_pieces_in_partition(capacity: int, batches: tasks.Batches) -> tasks.Batches:
    """Add ``task`` (partition id) and ``nth`` (zero-based local rank among equal-length pieces)."""
    seen_counts = np.zeros(capacity + 1, np.int64)
    partition_id = np.int32(TaskContext.get().partitionId())
    for batch in batches:
        lengths = batch["length"].to_numpy()
        counts = np.bincount(lengths, minlength=len(seen_counts))
        sorted_positions = np.argsort(np.argsort(lengths, kind="stable"))
        ranks = sorted_positions - tasks.offsets(counts)[lengths] + seen_counts[lengths]
        seen_counts += counts
        yield batch.append_column(
            "task", np.full(len(batch), partition_id)
        ).append_column("nth", ranks)


def _place(
    numbered: DataFrame, rank: Column, combinations: Iterable[tuple[Counter, int]]
) -> DataFrame:
    """Look up each piece's planned sequence and offset by its length and ``rank`` in that length."""
    slots = np.array(list(_slots(combinations)), np.int64).reshape(
        -1, len(_SLOT_COLUMNS)
    )
    plan = numbered.sparkSession.createDataFrame(
        pa.table(list(slots.T.copy()), _SLOT_COLUMNS)
    )
    rank_in_slot = rank - F.col("first_number")
    join_condition = (
        (F.col("length") == F.col("slot_length"))
        & (rank_in_slot >= 0)
        & (rank_in_slot < F.col("pieces"))
    )
    return (
        numbered.join(F.broadcast(plan), join_condition, "left")
        .withColumn("nth", rank_in_slot)
        .selectExpr(
            "row.*",
            "first_sequence + nth div per_sequence AS sequence_id",
            "first_offset + nth % per_sequence * length AS offset",
        )
    )


def _slots(combinations: Iterable[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and the start position for each length in each combination."""
    assigned_counts, sequence_id = Counter(), 0
    for combination, bin_count in combinations:
        offset = 0
        for length, copies in sorted(combination.items(), reverse=True):
            yield length, assigned_counts[
                length
            ], bin_count * copies, copies, sequence_id, offset
            assigned_counts[length] += bin_count * copies
            offset += copies * length
        sequence_id += bin_count


def _tokenise_and_split(
    definition: bytes, end_id: int, capacity: int, batches: tasks.Batches
) -> tasks.Batches:
    for docs in tasks.sliced(batches, "text"):
        ids, doc_lengths = unpack_ids(
            encode_documents(definition, end_id, docs["text"])
        )
        piece_counts = -(-doc_lengths // capacity)
        doc_indices = np.repeat(np.arange(len(docs)), piece_counts)
        piece_indices = (
            np.arange(len(doc_indices)) - tasks.offsets(piece_counts)[doc_indices]
        )
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )
        yield pa.record_batch(
            {
                "doc_id": docs["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": cut_ids(ids, lengths),
            }
        )
