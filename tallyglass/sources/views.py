"""SQL views that are stored alongside the tables of a data folder and persist across sessions.

A view is Spark SQL that references tables and other views through the same brace placeholders that
``SparkSession.sql`` uses for DataFrames: ``SELECT * FROM {flights} WHERE status = 'Arrived'``.
Literal braces must be doubled.

Views are not materialized, so a view reflects its tables at the time it is opened. Definitions
contain no paths, so the folder can be moved, and they need no metastore or server. Updates are
atomic: each one publishes all definitions as one new file, so readers see the old or the new set.
"""

from collections.abc import Collection, Mapping
from graphlib import CycleError, TopologicalSorter
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from tallyglass.session import clone_session
from tallyglass.sources.files import Folder
from tallyglass.sources.tables import table_path


class ViewStore:
    """Manages the views of one data folder. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir
        self._versions = Folder(spark, f"{data_dir}/views")

    def definitions(self) -> dict[str, dict]:
        """Return each view's ``sql``, ``reads`` and ``columns``, in dependency order."""
        return {
            view.pop("name"): view
            for view in self._versions.read_latest().get("views", [])
        }

    def publish(self, views: Mapping[str, str]) -> None:
        """Replace all stored views with ``views``, a mapping of name to SQL in any order.

        Nothing is written unless every view can be built from the data folder alone.
        """
        definitions = {
            name: {"sql": sql, "reads": _extract_placeholders(sql)}
            for name, sql in views.items()
        }
        files = Folder(self.spark, self.data_dir).names()
        tables = {
            file.removesuffix(".parquet") for file in files if file.endswith(".parquet")
        }
        for name, view in definitions.items():
            if name in tables or not name.isidentifier():
                raise ValueError(f"{name!r} cannot be the name of a view")
            if unresolved := set(view["reads"]) - tables - views.keys():
                raise ValueError(
                    f"The view {name} needs {', '.join(sorted(unresolved))}"
                )
        dfs = _build_views(clone_session(self.spark), self.data_dir, definitions, views)
        view_records = [
            {"name": name, **definitions[name], "columns": df.schema.simpleString()}
            for name, df in dfs.items()
            if name in views
        ]
        self._versions.publish_next({"views": view_records})

    def define(self, name: str, sql: str) -> None:
        """Create or replace a view. Fails if that would break a dependent view."""
        self.publish({**self._texts(), name: sql})

    def drop(self, name: str) -> None:
        """Drop a view. Fails if another view depends on it."""
        sql_by_name = self._texts()
        del sql_by_name[name]
        self.publish(sql_by_name)

    def open(self, name: str) -> DataFrame:
        """Return a view over its tables' current files, resolving only its own dependencies."""
        definitions = self.definitions()
        if name not in definitions:
            raise KeyError(
                f"{self.data_dir} has no view {name}, only {sorted(definitions)}"
            )
        return _build_views(self.spark, self.data_dir, definitions, [name])[name]

    def register(self) -> None:
        """Register every view as a temporary view of the same name in this session."""
        definitions = self.definitions()
        dfs = _build_views(self.spark, self.data_dir, definitions, definitions)
        for name in definitions:
            dfs[name].createOrReplaceTempView(f"`{name}`")

    def _texts(self) -> dict[str, str]:
        return {name: view["sql"] for name, view in self.definitions().items()}


def _extract_placeholders(sql: str) -> list[str]:
    return sorted(
        {name for _, name, _, _ in Formatter().parse(sql) if name is not None}
    )


def _build_views(
    spark: SparkSession,
    data_dir: str,
    definitions: Mapping[str, dict],
    view_names: Collection[str],
) -> dict[str, DataFrame]:
    """Build the requested views and their transitive dependencies in topological order."""
    dependencies, pending = {}, list(view_names)
    for name in pending:
        if name not in dependencies:
            dependencies[name] = (
                definitions[name]["reads"] if name in definitions else []
            )
            pending += dependencies[name]
    try:
        build_order = list(TopologicalSorter(dependencies).static_order())
    except CycleError as error:
        raise ValueError(
            f"These views read each other: {' > '.join(error.args[1])}"
        ) from None

    dfs = {}
    for name in build_order:
        if name not in definitions:
            dfs[name] = spark.read.parquet(table_path(data_dir, name))
            continue
        view = definitions[name]
        inputs = {dep: dfs[dep] for dep in dependencies[name]}
        # Wrap the stored SQL in a subquery so that opening a view cannot execute a command.
        query = f"SELECT * FROM (\n{view['sql']}\n)"
        dfs[name] = spark.sql(query, **inputs) if inputs else spark.sql(query.format())
        schema = dfs[name].schema.simpleString()
        if view.get("columns", schema) != schema:
            raise ValueError(
                f"{name} was published as {view['columns']} but now is {schema}"
            )
    return dfs
