"""Views and staging tables in the session catalog."""

import hashlib
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyglass.session import get_shared_dir

STAGING_DATABASE = "tallyglass_staging"


def list_tables(spark: SparkSession, prefix: str = "") -> dict[str, DataFrame]:
    """Return catalog tables and views starting with ``prefix``, keyed by their unprefixed names."""
    names = sorted(row.tableName for row in spark.sql("SHOW TABLES").collect())
    return {
        name.removeprefix(prefix): spark.table(name)
        for name in names
        if name.startswith(prefix)
    }


@contextmanager
def registered(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[str]:
    """Register tables as temp views, yield their name prefix, and drop the views on exit.

    The prefix is unique, so the views never shadow or collide with those of other jobs.
    """
    prefix = f"t{uuid.uuid4().hex}_"
    try:
        for name, df in tables.items():
            df.createTempView(prefix + name)
        yield prefix
    finally:
        for name in tables:
            spark.catalog.dropTempView(prefix + name)


def create_staging_database(spark: SparkSession) -> None:
    """Create the database that isolates the library's catalog tables, if it does not exist."""
    location = f"{get_shared_dir(spark)}/{STAGING_DATABASE}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {STAGING_DATABASE} LOCATION {{at}}", at=location
    )


@dataclass(frozen=True)
class StagingTable:
    """A typed catalog table for an intermediate result that several steps read.

    The table is created in a dedicated database with a name derived from ``folder``, so runs with
    different folders never collide. It is external: dropping it removes the catalog entry but keeps
    the files, so readers of an earlier run are unaffected.
    """

    spark: SparkSession
    purpose: str
    schema: str
    folder: str

    @property
    def short_name(self) -> str:
        """The unqualified table name."""
        return f"{self.purpose}_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"

    @property
    def name(self) -> str:
        """The database-qualified table name."""
        return f"{STAGING_DATABASE}.{self.short_name}"

    def drop(self) -> None:
        """Drop the table from an earlier run, if any. Raise if an unrelated table has this name."""
        if not self.spark.catalog.tableExists(self.name):
            return
        existing_table = self.spark.catalog.getTable(self.name)
        if (existing_table.tableType, existing_table.description) != (
            "EXTERNAL",
            self.folder,
        ):
            raise ValueError(f"{self.name} is not the staging table of {self.folder}")
        self.spark.sql("DROP TABLE IDENTIFIER(:name)", args={"name": self.name})

    def create(self) -> None:
        """Create an empty table in a new subdirectory of ``folder``."""
        create_staging_database(self.spark)
        path = f"{self.folder}/{self.purpose}-{uuid.uuid4().hex}"
        schema = StructType.fromDDL(self.schema)
        self.spark.catalog.createTable(
            self.name, path, "parquet", schema, description=self.folder
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by position and casting them to the table's schema."""
        fields = self.read().schema.fields
        if len(df.columns) != len(fields):
            raise ValueError(
                f"{self.name} has {len(fields)} columns, not {len(df.columns)}"
            )
        renamed_df = df.toDF(*(field.name for field in fields))
        typed_df = renamed_df.select(
            *(F.col(field.name).cast(field.dataType) for field in fields)
        )
        typed_df.write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Return the table as a DataFrame."""
        return self.spark.table(self.name)
