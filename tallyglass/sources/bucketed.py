"""Tables bucketed identically on a shared key, so they can be joined without a shuffle.

Joins and aggregations on that key run within each bucket. Data is shuffled once, at write time.

Each bucket is read by a single task, so a hot key would cause skew. Keys with more rows than an
average bucket are therefore moved out of every table's buckets into splittable, unbucketed files.
The layout is stored alongside the data, so later applications can use it without a metastore.
"""

import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.session import run_concurrently, get_shuffle_partitions
from tallyglass.sources.catalog import STAGING_DATABASE, create_staging_database
from tallyglass.sources.files import Folder

ROWS_PER_BUCKET = 20_000_000
MAX_BUCKETS = 100_000

# Keys with fewer rows than this are too small to cause significant skew.
MIN_HOT_ROWS = 1_000_000


@dataclass(frozen=True)
class BucketedTables:
    """Tables by name, with bucketed rows in ``buckets`` and any hot-key rows in ``overflow``."""

    buckets: dict[str, DataFrame]
    overflow: dict[str, DataFrame]

    @classmethod
    def write(
        cls, tables: Mapping[str, DataFrame], key: str, folder: str
    ) -> "BucketedTables":
        """Write the tables as a new version in ``folder``, visible to readers once complete."""
        spark = next(iter(tables.values())).sparkSession
        if len({df.schema[key].dataType for df in tables.values()}) > 1:
            raise ValueError(f"{key} must have one type in all tables, to hash alike")
        row_counts = dict(
            zip(tables, run_concurrently(spark, lambda df: df.count(), tables.values()))
        )
        required_buckets = math.ceil(max(row_counts.values()) / ROWS_PER_BUCKET)
        num_buckets = min(
            max(required_buckets, get_shuffle_partitions(spark)), MAX_BUCKETS
        )

        def find_hot_key_hashes(name: str) -> list[int]:
            """Collect the hashes of a table's hot keys. There are at most ``num_buckets``."""
            is_hot = F.col("count") > max(row_counts[name] / num_buckets, MIN_HOT_ROWS)
            key_counts_df = tables[name].groupBy(F.xxhash64(key)).count()
            return [key_hash for key_hash, _ in key_counts_df.filter(is_hot).collect()]

        hot_key_hashes = set().union(
            *run_concurrently(spark, find_hot_key_hashes, tables)
        )
        version = uuid.uuid4().hex
        is_hot = F.xxhash64(key).isin(*hot_key_hashes)

        def write_bucketed_table(name: str) -> None:
            path = Folder(spark, f"{folder}/{version}/{name}").full_path()
            unskewed_df = tables[name].filter(~is_hot)
            writer = (
                unskewed_df.repartition(num_buckets, key)
                .write.bucketBy(num_buckets, key)
                .sortBy(key)
            )
            with _temporary_table_name(spark) as table_name:
                writer.saveAsTable(table_name, "parquet", path=f"{path}/buckets")
            if hot_key_hashes:
                tables[name].filter(is_hot).write.parquet(f"{path}/overflow")

        create_staging_database(spark)
        run_concurrently(spark, write_bucketed_table, tables)
        schemas = {name: df.schema.toNullable().toDDL() for name, df in tables.items()}
        layout = {
            "key": key,
            "buckets": num_buckets,
            "hot_keys": len(hot_key_hashes),
            "schemas": schemas,
        }
        Folder(spark, f"{folder}/layouts").publish_next({"version": version, **layout})
        return cls.open(spark, folder)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "BucketedTables":
        """Load the latest version of the tables in ``folder``."""
        if not (layout := Folder(spark, f"{folder}/layouts").read_latest()):
            raise FileNotFoundError(f"{folder} holds no bucketed tables")
        create_staging_database(spark)
        key, buckets, overflow = layout["key"], {}, {}
        bucket_clause = f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {layout['buckets']} BUCKETS"
        for name, schema in layout["schemas"].items():
            path = Folder(spark, f"{folder}/{layout['version']}/{name}").full_path()
            with _temporary_table_name(spark) as table_name:
                create_sql = f"CREATE TABLE {table_name} ({schema}) USING parquet {bucket_clause}"
                spark.sql(f"{create_sql} LOCATION {{at}}", at=f"{path}/buckets")
                buckets[name] = spark.table(table_name)
            if layout["hot_keys"]:
                overflow[name] = spark.read.schema(schema).parquet(f"{path}/overflow")
        return cls(buckets, overflow)

    def per_key(
        self, transform: Callable[[Mapping[str, DataFrame]], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to the bucketed and overflow tables, and union the results.

        Each output row must depend on a single key.
        """
        result_df = transform(self.buckets)
        return result_df.union(transform(self.overflow)) if self.overflow else result_df


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only supports bucketing for catalog tables. Dropping an external table keeps its files.
    """
    name = f"{STAGING_DATABASE}.buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
