"""Helpers for building small DataFrames and data folders."""

import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyglass.sources.schemas import TABLE_SCHEMAS


def make_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a DataFrame from tuples."""
    names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table(schema, [dict(zip(names, row)) for row in rows]), schema
    )


def table(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with a declared table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(
        _to_arrow_table(TABLE_SCHEMAS[name], rows), TABLE_SCHEMAS[name]
    )


def write_data_folder(folder: Path, **tables: Sequence[dict]) -> str:
    """Atomically add one Parquet file to each given table, so streams never see a partial file."""
    for name, rows in tables.items():
        path = Path(folder, f"{name}.parquet")
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(_to_arrow_table(TABLE_SCHEMAS[name], rows), path / "_arriving")
        (path / "_arriving").rename(path / f"{uuid.uuid4().hex}.parquet")
    return str(folder)


def _to_arrow_table(schema: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))
