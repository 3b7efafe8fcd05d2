"""Helpers for Parquet table I/O, inline tables and report output."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyglass.session import generate_output_path, run_concurrently
from tallyglass.sources.files import OUTPUT_MARKER, Folder
from tallyglass.sources.schemas import TABLE_SCHEMAS, check_schema


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema, so no files are opened for schema inference."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several tables with their declared schemas."""
    return [read_table(spark, data_dir, table) for table in tables]


def discover_tables(
    spark: SparkSession, data_dir: str, tables: Sequence[str]
) -> dict[str, DataFrame]:
    """Read tables with schemas inferred from their files."""
    paths = [table_path(data_dir, table) for table in tables]
    return dict(
        zip(
            tables,
            run_concurrently(spark, lambda path: spark.read.parquet(path), paths),
        )
    )


def register_folder(spark: SparkSession, data_dir: str) -> None:
    """Register each table in ``data_dir`` as a temporary view with the same name."""
    files = (
        name for name in Folder(spark, data_dir).names() if name.endswith(".parquet")
    )
    tables = [name.removesuffix(".parquet") for name in files]
    for table, df in discover_tables(spark, data_dir, tables).items():
        df.createOrReplaceTempView(f"`{table}`")


def read_checked_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    """Like :func:`read_tables`, but raise if the files do not match their declared schema.

    Jobs use this because Spark would otherwise silently fill missing columns with nulls.
    """
    for table, df in discover_tables(spark, data_dir, tables).items():
        check_schema(table, df.schema)
    return read_tables(spark, data_dir, *tables)


def inline_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Build a small table of literals that, unlike ``createDataFrame``, needs no Python worker."""
    records = F.array(
        *(F.struct(*map(F.lit, row)).cast(f"struct<{schema}>") for row in rows)
    )
    typed_records = records.cast(f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(typed_records))


def write_table(rows: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write ``rows`` to the folder ``output_dir/name``, and read them back.

    Previous output is overwritten. Any other content at the path raises an error and is preserved.
    """
    path = f"{output_dir}/{name}"
    with Folder(rows.sparkSession, path).as_output():
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def append_table(rows: DataFrame, output_dir: str, name: str) -> None:
    """Append ``rows`` to a table created by :func:`write_table`. Raise for any other folder."""
    path = f"{output_dir}/{name}"
    if not Folder(rows.sparkSession, path).holds(OUTPUT_MARKER):
        raise FileNotFoundError(f"{path} is not an output of this library")
    rows.write.mode("append").parquet(path)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, for large results that are read several times.

    Unlike a checkpoint, the staged copy is compressed and supports column pruning. It is written to
    a new folder that is deleted when the application exits.
    """
    return IterationStager().stage(rows)


class IterationStager:
    """Stages the results of a loop in which each iteration reads only the previous result."""

    def __init__(self) -> None:
        self._last: Folder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` like :func:`stage`, then delete this stager's previous output."""
        spark = rows.sparkSession
        path = generate_output_path(spark, "staged")
        rows.write.parquet(path)
        if self._last:
            self._last.discard()
        self._last = Folder(spark, path)
        self._last.discard_on_exit()
        return spark.read.schema(rows.schema).parquet(path)


def write_partitioned_table(
    rows: DataFrame, output_dir: str, name: str, by: str
) -> DataFrame:
    """Like :func:`write_table`, but partition the output on the column ``by``."""
    path = f"{output_dir}/{name}"
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    with Folder(rows.sparkSession, path).as_output():
        writer.partitionBy(by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path).select(rows.columns)


def write_reports(
    spark: SparkSession, output_dir: str, reports: Mapping[str, Callable[[], DataFrame]]
) -> dict[str, DataFrame]:
    """Build and write independent reports concurrently, and return the written tables by name.

    Reports are passed as callables because building one may itself trigger Spark jobs.
    """

    def write_report(name: str) -> DataFrame:
        return write_table(reports[name](), output_dir, name)

    return dict(zip(reports, run_concurrently(spark, write_report, reports)))
