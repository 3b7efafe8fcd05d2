"""Ingest a database stored in one or more SQLite files, or query it in place.

The files can be on any file system Spark supports. As usual in Spark, paths without a scheme use
the session's default file system. ``file:`` paths are opened in place and must be mounted on every
executor; their large tables are partitioned by key range. Any other file is loaded in full by a
single task and must be under 2 GB, so export a larger database as several files or mount it.

Files are opened read-only and must not change during a read. Tables spanning files are unioned.
"""

import glob
import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote, urlparse

from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import DataType, StructField, StructType

from tallyglass.functions.columns import named, parse_or_fail
from tallyglass.session import cut_lineage, run_concurrently, clone_session
from tallyglass.sources import sqlite_source, sqlite_tasks
from tallyglass.sources.scans import ScanRequirement, get_scan_requirements
from tallyglass.sources.sqlite_tasks import (
    NATIVE_TYPES,
    build_fetch_schema,
    quote_identifier,
    to_spark_type,
)
from tallyglass.sources.tables import write_table

cloudpickle.register_pickle_by_value(sqlite_tasks)
cloudpickle.register_pickle_by_value(sqlite_source)

ROWS_PER_TASK = 500_000


class IncompleteIngest(RuntimeError):
    """Raised when an ingested table's row count does not match the source."""


@dataclass(frozen=True)
class SqliteTable:
    """A SQLite table's catalog metadata and input partitions."""

    name: str
    column_types: dict[str, str]
    row_count: int
    piece_count: int
    pieces: DataFrame

    def read(self) -> DataFrame:
        """Read all rows, failing if a value cannot be cast to its column's type."""
        schema = build_fetch_schema(self.column_types)
        read = partial(sqlite_tasks.read_pieces, schema)
        return _cast_columns(
            self.pieces.mapInArrow(read, from_arrow_schema(schema)), self.column_types
        )


def read_catalog(
    spark: SparkSession, files: str | Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> dict[str, SqliteTable]:
    """List the tables in ``files`` (paths or a glob) with their column types and row counts."""
    files_df = _find_files(spark, files)
    is_mounted = "content" not in files_df.columns
    list_partitions = partial(
        sqlite_tasks.list_pieces, rows_per_task if is_mounted else 2**62
    )
    partitions = cut_lineage(
        files_df.mapInArrow(
            list_partitions, from_arrow_schema(sqlite_tasks.PIECE_SCHEMA)
        )
    )
    tables = {}
    metadata = _aggregate_by_table(partitions, F.sum("row_count"), F.count("*"))
    for name, (types, paths, row_count, num_partitions) in metadata.items():
        if is_mounted:
            table_partitions = partitions.where(F.col("table_name") == name)
            table_partitions = table_partitions.repartitionByRange(
                num_partitions, "path", "key_range"
            )
        else:
            table_partitions = files_df.where(F.col("path").isin(paths)).withColumn(
                "table_name", F.lit(name)
            )
        tables[name] = SqliteTable(
            name, types, row_count, num_partitions, table_partitions
        )
    return tables


def query_database(
    spark: SparkSession,
    files: str | Sequence[str],
    sql: str,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Query the tables in place with Spark SQL. ``:name`` parameters are bound, not interpolated.

    Per-table filters and column pruning are pushed down to SQLite, which can use its indexes. Spark
    executes the rest of the query. Unreferenced tables are not read. The query runs in an isolated
    session, so its tables and the caller's temporary views cannot shadow each other.
    """
    session = clone_session(spark)
    parameters = dict(parameters or {})
    session.dataSource.register(sqlite_source.SqliteSource)
    files_df = _find_files(session, files)
    catalog_schema = from_arrow_schema(sqlite_tasks.TABLE_SCHEMA)
    tables = _aggregate_by_table(
        files_df.mapInArrow(sqlite_tasks.list_tables, catalog_schema)
    )
    schemas = {
        name: StructType(
            [StructField(c, DataType.fromDDL(dtype)) for c, dtype in types.items()]
        )
        for name, (types, _) in tables.items()
    }
    requirements = get_scan_requirements(spark, schemas, sql, parameters)

    def register_view(name: str) -> None:
        types, paths = tables[name]
        if name in requirements:
            df = _fetch_table(files_df, paths, name, types, requirements[name])
        else:
            df = session.range(0).drop("id")
        _cast_columns(df, types).createTempView(quote_identifier(name))

    run_concurrently(session, register_view, tables)
    return session.sql(sql, args=parameters)


def ingest_database(
    spark: SparkSession, files: str | Sequence[str], output_dir: str
) -> dict[str, DataFrame]:
    """Copy each table to ``output_dir/<table>.parquet``, verify row counts and return the copies.

    Each folder is fully overwritten, so an interrupted run can be retried safely.
    """

    def ingest_table(table: SqliteTable) -> DataFrame:
        if not re.fullmatch(r"\w[\w \-]*", table.name):
            raise ValueError(
                f"The table name {table.name!r} is not safe as a folder name"
            )
        loaded_df = write_table(table.read(), output_dir, f"{table.name}.parquet")
        if (loaded_count := loaded_df.count()) != table.row_count:
            raise IncompleteIngest(
                f"{table.name}: loaded {loaded_count} of {table.row_count} rows"
            )
        return loaded_df

    tables = read_catalog(spark, files)
    return dict(zip(tables, run_concurrently(spark, ingest_table, tables.values())))


def _find_files(spark: SparkSession, files: str | Sequence[str]) -> DataFrame:
    """Return each file's URI as ``path``, plus its ``content`` unless all files are mounted."""
    try:
        df = spark.read.format("binaryFile").load(
            files if isinstance(files, str) else [*files]
        )
    except AnalysisException as error:
        raise FileNotFoundError(f"No SQLite files in {files!r}") from error
    if not (paths := df.inputFiles()):
        raise FileNotFoundError(f"No SQLite files in {files!r}")
    is_mounted = all(path.startswith("file:") for path in paths)
    uri = F.col("_metadata.file_path").alias("path")
    return df.select([uri] if is_mounted else [uri, "content"])


def _aggregate_by_table(catalog_df: DataFrame, *aggregates: Column) -> dict[str, tuple]:
    """Return each table's Spark column types, file paths and the given aggregates."""
    tables = {}
    grouped_df = catalog_df.groupBy("table_name", "columns").agg(
        F.collect_set("path"), *aggregates
    )
    for name, columns, *agg_values in sorted(grouped_df.collect()):
        if name in tables:
            raise ValueError(f"The files disagree on the columns of {name}")
        tables[name] = {
            c: to_spark_type(dtype) for c, dtype in json.loads(columns).items()
        }, *agg_values
    return tables


def _fetch_table(
    files_df: DataFrame,
    paths: Sequence[str],
    table: str,
    types: Mapping[str, str],
    requirement: ScanRequirement,
) -> DataFrame:
    """Read a table's required columns and rows. Count-only scans read just the first column."""
    spark = files_df.sparkSession
    columns = [name for name in types if name in requirement.columns] or [*types][:1]
    arrow_schema = build_fetch_schema({name: types[name] for name in columns})
    schema = from_arrow_schema(arrow_schema)
    if "content" in files_df.columns:
        selection = sqlite_source.Selection(table, arrow_schema, requirement.filter)
        return files_df.where(F.col("path").isin(paths)).mapInArrow(
            selection.read_delivered, schema
        )
    files = [glob.escape(unquote(urlparse(path).path)) for path in paths]
    options = {
        "filter": json.dumps(requirement.filter),
        "pieces": spark.sparkContext.defaultParallelism,
    }
    return spark.read.load(files, "sqlite", schema, table=table, **options)


def _cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to their declared types, filling missing columns with nulls."""

    def cast_column(name: str, dtype: str) -> Column:
        if name not in df.columns:
            return F.lit(None).cast(dtype).alias(name)
        return (
            named(name)
            if dtype in NATIVE_TYPES
            else parse_or_fail(name, DataType.fromDDL(dtype))
        )

    return df.select([cast_column(name, dtype) for name, dtype in types.items()])
