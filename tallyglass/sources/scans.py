"""Extract the required columns and filters for each table from a SQL query's physical plan.

The query is planned, but not executed, against empty placeholder tables. The plan's scan nodes
provide the columns and filters, enabling column pruning and predicate pushdown for sources that
Spark cannot prune itself.

A filter is a tree of lists, each starting with the name of a Spark source filter, such as
``["Or", ["IsNull", "amount"], ["In", "status", "Arrived", "Cancelled"]]``. Non-null values other
than booleans, numbers and strings are serialized as strings. An empty ``And`` matches every row.
"""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

from py4j.java_collections import JavaArray
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tallyglass.session import clone_session

# These settings finalize the plan before execution, expose every scan and format dates as ISO.
PLANNING_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.datetime.java8API.enabled": "true",
    "spark.sql.exchange.reuse": "false",
    "spark.sql.execution.reuseSubquery": "false",
    "spark.sql.sources.useV1SourceList": "parquet",
}


class ScanRequirement(NamedTuple):
    """The union of the columns read by a table's scans, and their filters combined with OR."""

    columns: set[str]
    filter: list


def get_scan_requirements(
    spark: SparkSession,
    schemas: Mapping[str, StructType],
    sql: str,
    parameters: Mapping[str, object],
) -> dict[str, ScanRequirement]:
    """Return the scan requirement for each table a query reads. Raise on non-query statements."""
    session = clone_session(spark, PLANNING_SETTINGS)
    for table, schema in schemas.items():
        placeholder_df = session.read.schema(schema).option("table", table).parquet()
        placeholder_df.createTempView("`" + table.replace("`", "``") + "`")
    query_df = session.sql(
        f"SELECT * FROM (\n{sql.rstrip().rstrip(';')}\n)", args=dict(parameters)
    )
    plan = query_df._jdf.queryExecution().executedPlan()
    requirements = {}
    datasources = spark.sparkContext._jvm.org.apache.spark.sql.execution.datasources
    translate = getattr(
        getattr(datasources, "DataSourceStrategy$"), "MODULE$"
    ).translateFilter
    for subplan in (plan, *_iter_jvm_collection(plan.subqueriesAll())):
        for scan in _iter_jvm_collection(subplan.collectLeaves()):
            if scan.productPrefix() != "FileSourceScanExec":
                continue
            for table in _iter_jvm_collection(scan.relation().options().get("table")):
                requirement = requirements.setdefault(
                    table, ScanRequirement(set(), ["Or"])
                )
                requirement.columns.update(scan.requiredSchema().fieldNames())
                filters = (
                    translate(expr, False)
                    for expr in _iter_jvm_collection(scan.dataFilters())
                )
                requirement.filter.append(
                    [
                        "And",
                        *(_serialize_filter(f.get()) for f in filters if f.isDefined()),
                    ]
                )
    return requirements


def _serialize_filter(source_filter: JavaObject) -> list:
    filter_type = source_filter.productPrefix()
    operands = map(source_filter.productElement, range(source_filter.productArity()))
    if filter_type in ("And", "Or", "Not"):
        return [filter_type, *map(_serialize_filter, operands)]
    value_lists = (
        operand if isinstance(operand, JavaArray) else [operand] for operand in operands
    )
    json_scalar = str | int | float | None
    return [
        filter_type,
        *(
            v if isinstance(v, json_scalar) else str(v)
            for values in value_lists
            for v in values
        ),
    ]


def _iter_jvm_collection(collection: JavaObject) -> Iterator:
    iterator = collection.iterator()
    while iterator.hasNext():
        yield iterator.next()
