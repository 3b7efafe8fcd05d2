"""Parquet tables with atomic, exactly-once batch writes.

Each batch writes a new folder under ``data/``, then publishes a commit file under ``batches/``
listing the folders in the new table version. That file both commits the data and marks the batch as
processed, so a run that fails earlier leaves the table unchanged and can be retried safely.
Concurrent writers are not supported.

A writer deletes its own folders once the last ``KEPT_VERSIONS`` commits no longer reference them,
so a reader must finish within that many batches. Folders from earlier runs are never deleted.
"""

import threading
import uuid
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyglass.sources.batches import Batch
from tallyglass.sources.files import Folder
from tallyglass.sources.tables import inline_table

LAYOUT_VERSION = 2
KEPT_VERSIONS = 10
LAYERS_PER_MERGE = 8

Reduce = Callable[[DataFrame], DataFrame]


class _CommittedTable:
    """Manages the commit log of the table at ``path``. Each commit maps part names to folders."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._log = Folder(spark, f"{path}/batches")
        commits = self._log.names()
        if commits and self._log.read_json(commits[-1]).get("layout") != LAYOUT_VERSION:
            raise ValueError(
                f"{path} has commits of an older layout; rebuild it in a new folder"
            )
        self._next_commit = int(max(commits, default="0").removesuffix(".json"))
        self._last = {"folders": {}, "versions": {}}
        self._catching_up = threading.Lock()
        self._own_folders: set[str] = set()
        self._recently_used: deque[set[str]] = deque(maxlen=KEPT_VERSIONS)

    def has(self, batch: Batch) -> bool:
        """Return whether this is the most recently committed version of the batch."""
        return self._latest()["versions"].get(batch.name) == batch.version

    def commit_count(self) -> int:
        """Return the number of committed batches."""
        self._latest()
        return self._next_commit

    def _latest(self) -> dict:
        """Return the latest commit, probing by sequence number to avoid listing the log again."""
        with self._catching_up:
            while self._log.holds(name := self._next_name()):
                self._last, self._next_commit = (
                    self._log.read_json(name),
                    self._next_commit + 1,
                )
            return self._last

    def _next_name(self) -> str:
        return f"{self._next_commit:010d}.json"

    def _commit(self, batch: Batch, folders: dict[str, str]) -> None:
        versions = self._last["versions"] | {batch.name: batch.version}
        commit = {"layout": LAYOUT_VERSION, "folders": folders, "versions": versions}
        self._log.publish_json(self._next_name(), commit)
        self._recently_used.append(set(folders.values()))
        for folder in self._own_folders.difference(*self._recently_used):
            Folder(self.spark, self._data(folder)).discard()
            self._own_folders.remove(folder)

    def _new_folder(self) -> str:
        self._own_folders.add(folder := uuid.uuid4().hex)
        return folder

    def _data(self, folder: str) -> str:
        return f"{self.path}/data/{folder}"

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return inline_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._data, folders))


class MergedTable(_CommittedTable):
    """A small copy-on-write table, such as daily totals, that each batch rewrites in full."""

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._read(list(self._latest()["folders"].values()))

    def merge(self, batch: Batch, changes_df: DataFrame, combine: Reduce) -> None:
        """Union ``changes_df`` with the current rows, apply ``combine`` and commit the result."""
        self.replace(batch, combine(self.read().unionByName(changes_df)))

    def replace(self, batch: Batch, df: DataFrame) -> None:
        """Overwrite the table with ``df``, unless the batch is already committed."""
        if not self.has(batch):
            df.hint("rebalance").write.parquet(self._data(folder := self._new_folder()))
            self._commit(batch, {"all": folder})


class LayeredTable(_CommittedTable):
    """A merge-on-read table: each batch writes only its changes, which ``combine`` resolves.

    Every ``LAYERS_PER_MERGE`` layers at one level are compacted into one layer at the next, so both
    the layer count and write amplification grow logarithmically with the number of batches.
    Files are sorted by ``order`` to enable data skipping for filters on that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Reduce,
        order: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._combine, self._order = combine, order

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._combine(self._read(list(self._latest()["folders"].values())))

    def add(self, batch: Batch, changes_df: DataFrame) -> None:
        """Add a batch unless already committed. ``changes_df`` is always evaluated exactly once."""
        if self.has(batch):
            changes_df.write.format("noop").mode("append").save()
            return
        layers, folders_to_compact, level = dict(self._latest()["folders"]), [], 0
        while True:
            level_layers = [name for name in layers if name.startswith(f"{level}.")]
            if len(level_layers) < LAYERS_PER_MERGE - 1:
                break
            folders_to_compact += map(layers.pop, level_layers)
            level += 1
        layers[f"{level}.{len(level_layers)}"] = folder = self._new_folder()
        layer_df = self._combine(self._read(folders_to_compact).unionByName(changes_df))
        layer_df = (
            layer_df.sortWithinPartitions(self._order) if self._order else layer_df
        )
        layer_df.write.parquet(self._data(folder))
        self._commit(batch, layers)


class UpsertTable:
    """A layered summary table in which each batch replaces all rows for the affected keys."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        window = Window.partitionBy(*keys).orderBy(F.desc("revision"), F.desc("is_row"))

        def keep_latest_revision(df: DataFrame) -> DataFrame:
            return (
                df.withColumn("age", F.rank().over(window))
                .filter("age = 1")
                .drop("age")
            )

        layer_schema = f"{schema}, revision bigint, is_row boolean"
        self._layers = LayeredTable(spark, path, layer_schema, keep_latest_revision)

    def read(self) -> DataFrame:
        """Read the latest snapshot of the table."""
        return self._layers.read().filter("is_row").drop("revision", "is_row")

    def revise(self, batch: Batch, keys: DataFrame, df: DataFrame) -> None:
        """Replace all rows for the distinct ``keys`` with ``df``, deleting keys absent from it."""
        changes = df.withColumn("is_row", F.lit(True)).unionByName(
            keys, allowMissingColumns=True
        )
        self._layers.add(
            batch, changes.withColumn("revision", F.lit(self._layers.commit_count()))
        )
