"""Track which of a table's files a job has ingested, so that reruns read only new files."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyglass.sources.batches import Batch
from tallyglass.sources.merged import MergedTable
from tallyglass.sources.tables import read_checked_tables, table_path

_FILE_METADATA_TYPES = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
}


class IncrementalInput(NamedTuple):
    """A table's ``rows`` and the subset ``added`` since the last run (None if unknown)."""

    rows: DataFrame
    added: DataFrame | None


@contextmanager
def arrivals(
    spark: SparkSession, data_dir: str, table: str, output_dir: str
) -> Iterator[IncrementalInput]:
    """Yield the input for an incremental load, and mark its files as ingested only on success.

    Files are compared by path, size and modification time, without being opened. If an ingested
    file has been modified or deleted, any row may be new, so ``added`` is None as on the first run.
    """
    schema = ", ".join(
        f"{field} {data_type}" for field, data_type in _FILE_METADATA_TYPES.items()
    )
    ledger = MergedTable(spark, f"{output_dir}/files_seen/{table}", schema)
    # List files before reading the table, so one that arrives in between is not marked as ingested.
    listing_df = spark.read.format("binaryFile").load(table_path(data_dir, table))
    files_df = listing_df.select(
        [f"_metadata.{field}" for field in _FILE_METADATA_TYPES]
    )
    (source_df,) = read_checked_tables(spark, data_dir, table)

    new_paths, added_df = None, None
    if (commit_count := ledger.commit_count()) and ledger.read().subtract(
        files_df
    ).isEmpty():
        new_paths = [
            row.file_path for row in files_df.subtract(ledger.read()).collect()
        ]
        added_df = source_df.filter(
            source_df.metadataColumn("_metadata").file_path.isin(new_paths)
        )
    yield IncrementalInput(source_df, added_df)
    if new_paths != []:
        ledger.replace(Batch("run", str(commit_count)), files_df)
