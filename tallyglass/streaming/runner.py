"""Helpers for reading landing folders as streams and starting streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyglass.functions.aggregates import varies
from tallyglass.sources.batches import Batch
from tallyglass.sources.schemas import TABLE_SCHEMAS
from tallyglass.sources.tables import table_path

# State store defaults for each query. Values set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

Merge = Callable[[Batch, DataFrame], None]


@dataclass(frozen=True)
class LiveTable:
    """A streaming query and a function that reads its result as of the last completed batch."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def wait(self) -> DataFrame:
        """Block until the query terminates and return its result. Raises if the query failed."""
        self.query.awaitTermination()
        return self.read()


def read_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the Parquet files that land in a table's folder, using its declared schema.

    ``maxFileAge`` is raised because Spark by default skips files over a week older than the newest.
    """
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    return reader.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first batch, no matter how late its duplicates arrive.

    A streaming ``dropDuplicates`` shuffles every duplicate to one task, whereas an aggregation
    combines them before the shuffle. A row is new if all its occurrences share one batch timestamp.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(stream.columns)
        .agg(varies("_batch_time").alias("_seen_before"))
        .filter(~F.col("_seen_before"))
        .select(stream.columns)
    )


def start_merge_query(
    changes: DataFrame, merge_batch: Merge, output_dir: str, every: str | None
) -> StreamingQuery:
    """Start a query that passes each batch and its new or updated rows to ``merge_batch``.

    ``every`` is the trigger interval, such as '1 minute'. If unset, the query ends once caught up.

    After a restart, the unfinished batch is replayed with the same version and rows. A stateful
    stream commits its state when its rows are evaluated, so ``merge_batch`` must evaluate them
    exactly once, even for a batch it has already stored. A write or ``cut_lineage`` does this.
    """
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: merge_batch(Batch("stream", str(batch_id)), batch_df)
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    with _default_settings(changes.sparkSession, STATE_SETTINGS):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output_dir}/checkpoint"
        )


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply settings the session has not set. A query copies them when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
