"""On-disk storage for a tokenised corpus, as grammar-compressed shards with random access.

The corpus is a single stream of token ids: documents in ascending ``doc_id`` order, each followed
by an end-of-document token. A store is a directory containing:

``shards/``
    Parquet files with one row per shard of whole documents: their ids and lengths, and the shard's
    Re-Pair grammar serialised by :meth:`Grammar.to_bytes`. Each task writes one partition
    (``part``) of the stream, and each shard records its offset within that partition.
``manifest.json``
    The stream offset of each partition. It is written last, so it marks the store as complete.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyglass.functions.columns import array_literal
from tallyglass.llm import tasks
from tallyglass.llm.grammar import Grammar
from tallyglass.llm.pieces import ID_TYPE, cut_ids, unpack_ids
from tallyglass.llm.vocabularies import encode_documents, read_vocabulary
from tallyglass.operators.skew import salted_sort
from tallyglass.sources.files import Folder

SHARD_TOKENS = 2**19
MANIFEST = "manifest.json"

SHARD_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int64()),
        "grammar": pa.binary(),
    }
)

# Rows are large, so the writer must check its buffer size after each row to keep row groups small.
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 * 2**20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


@dataclass(frozen=True)
class TokenStore:
    """An open token store. Token ids are returned as binary strings of little-endian uint32."""

    shards: DataFrame
    part_starts: list[int]

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer: str,
        end_id: int,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenise ``docs`` (doc_id, text) with a ``tokenizers`` file and write a new store.

        Null or empty text is encoded as just ``end_id``. Shards end on document boundaries, so
        documents are never split. Null ids sort first, rows with duplicate ids are all written in
        arbitrary order, and other columns are ignored. If the store already exists, the write
        fails without modifying it. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        texts = docs.select(
            F.col("doc_id").cast("long"), tasks.text_or_empty("text").alias("text")
        )
        compress = partial(
            _encode_partition, read_vocabulary(tokenizer), end_id, shard_tokens
        )
        schema = from_arrow_schema(SHARD_SCHEMA)
        shards = tasks.map_batches(salted_sort(texts, "doc_id"), compress, schema)
        shards.write.options(**_PARQUET_OPTIONS).parquet(f"{path}/shards")

        sizes = dict(
            _read_shards(spark, path).groupBy("part").sum("n_tokens").collect()
        )
        starts = tasks.offsets(
            [sizes.get(part, 0) for part in range(max(sizes, default=-1) + 1)]
        )
        manifest = {
            "tokenizer": tokenizer,
            "end_id": end_id,
            "part_starts": starts.tolist(),
        }
        Folder(spark, path).publish_json(MANIFEST, manifest)
        return cls.open(spark, path)

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TokenStore":
        """Open the store at ``path``."""
        manifest = Folder(spark, path).read_json(MANIFEST)
        return cls(_read_shards(spark, path), manifest["part_starts"])

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the stream."""
        return self.part_starts[-1]

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, ids) per document; ``start`` is its stream offset."""
        schema = "doc_id long, start long, n_tokens long, ids binary"
        return tasks.map_batches(self._located(), _read_documents, schema)

    def window(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in ``[start, stop)`` as one (start, ids) row per overlapping shard.

        Only the relevant partitions are read, and only the required grammar symbols are expanded.
        """
        first, last = np.searchsorted(self.part_starts, [start, stop], side="right") - 1
        overlaps = (F.col("start") < stop) & (
            F.col("start") + F.col("n_tokens") > start
        )
        shards = self._located().where(
            F.col("part").between(int(first), int(last)) & overlaps
        )
        read = partial(_read_window, start, stop)
        return tasks.map_batches(
            shards.select("start", "grammar"), read, "start long, ids binary"
        )

    def _located(self) -> DataFrame:
        part_start = F.get(array_literal(self.part_starts, "long"), F.col("part"))
        return self.shards.withColumn("start", part_start + F.col("start_in_part"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(SHARD_SCHEMA)).parquet(f"{path}/shards")


def _encode_partition(
    definition: bytes, end_id: int, shard_tokens: int, batches: tasks.Batches
) -> tasks.Batches:
    part, offset = TaskContext.get().partitionId(), 0
    for doc_ids, packed_tokens in _fill_shards(
        definition, end_id, shard_tokens, batches
    ):
        ids, lengths = unpack_ids(pa.array(packed_tokens))
        row = (
            part,
            offset,
            len(ids),
            doc_ids,
            lengths.tolist(),
            Grammar.compress(ids).to_bytes(),
        )
        yield pa.record_batch([[value] for value in row], SHARD_SCHEMA)
        offset += len(ids)


def _fill_shards(
    definition: bytes, end_id: int, shard_tokens: int, batches: tasks.Batches
) -> Iterator[tuple[list[int], list[bytes]]]:
    """Yield the document ids and packed tokens of each shard."""
    doc_ids, packed_tokens, token_count = [], [], 0
    for batch in tasks.sliced(batches, "text"):
        encoded = encode_documents(definition, end_id, batch["text"])
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoded.to_pylist()):
            doc_ids.append(doc_id)
            packed_tokens.append(ids)
            token_count += len(ids) // ID_TYPE.itemsize
            if token_count >= shard_tokens:
                yield doc_ids, packed_tokens
                doc_ids, packed_tokens, token_count = [], [], 0
    if doc_ids:
        yield doc_ids, packed_tokens


def _read_documents(batches: tasks.Batches) -> tasks.Batches:
    for shard in (row for batch in batches for row in batch.to_struct_array()):
        grammar = Grammar.from_bytes(shard["grammar"].as_py())
        lengths = shard["doc_lengths"].values.to_numpy()
        yield pa.record_batch(
            {
                "doc_id": shard["doc_ids"].values,
                "start": shard["start"].as_py() + tasks.offsets(lengths)[:-1],
                "n_tokens": lengths,
                "ids": cut_ids(grammar.extract(0, len(grammar)), lengths),
            }
        )


def _read_window(start: int, stop: int, batches: tasks.Batches) -> tasks.Batches:
    for shard in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        shard_start = shard["start"]
        ids = Grammar.from_bytes(shard["grammar"]).extract(
            start - shard_start, stop - shard_start
        )
        yield pa.record_batch(
            {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
        )
