"""Command-line interface for listing and running queries, batch jobs and streaming jobs."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyglass.plans.airline import jobs as airline_jobs
from tallyglass.plans.airline import queries as airline
from tallyglass.plans.epidemic import jobs as epidemic_jobs
from tallyglass.plans.epidemic import queries as epidemic
from tallyglass.plans.music import jobs as music_jobs
from tallyglass.plans.music import queries as music
from tallyglass.plans.video import jobs as video_jobs
from tallyglass.plans.video import queries as video
from tallyglass.session import build_session
from tallyglass.sources.csv import write_csv
from tallyglass.sources.tables import register_folder, write_table
from tallyglass.sources.views import ViewStore
from tallyglass.streaming import jobs as stream_jobs


def _collect_public_functions(**modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in each module, keyed by '<study>.<function>'."""
    return {
        f"{study}.{name}": function
        for study, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _collect_public_functions(
    epidemic=epidemic, music=music, video=video, airline=airline
)
JOBS = _collect_public_functions(
    epidemic=epidemic_jobs,
    music=music_jobs,
    video=video_jobs,
    airline=airline_jobs,
    stream=stream_jobs,
)
WRITERS = {"parquet": write_table, "csv": write_csv}
JOB_OPTIONS = {
    "titles": {"nargs": "+", "help": "the songs that the music study picks out"},
    "month": {"help": "the one month of a stored table to rebuild, as YYYY-MM"},
    "infer": {"action": "store_true", "help": "infer the columns of a video CSV"},
    "split": {
        "action": argparse.BooleanOptionalAction,
        "help": "split CSV files of any size",
    },
    "history": {"help": "the data folder whose videos are the scoring baseline"},
    "every": {"help": "keep a stream running at this interval, such as '1 minute'"},
    "before": {
        "type": date.fromisoformat,
        "help": "store only reports filed before this day",
    },
    "since": {
        "type": date.fromisoformat,
        "help": "add only reports filed from this day on",
    },
    "seat_cost": {"type": float, "help": "what one seat costs per flight"},
    "seat_km_cost": {"type": float, "help": "what one seat costs per kilometre"},
    "sql": {
        "help": "the query to run on a database, with :name markers for parameters"
    },
    "parameters": {
        "type": json.loads,
        "help": "the values for those markers, as a JSON object",
    },
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse and run the command in ``argv``, which defaults to the process arguments."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        _print_index("Queries", QUERIES)
        _print_index("Jobs", JOBS)
        return
    spark = SparkSession.getActiveSession() or build_session()
    result = arguments.run(spark, arguments)
    if getattr(arguments, "output", None):
        WRITERS[arguments.format](result, arguments.output, arguments.name)
    else:
        result.show(truncate=40)


def _run_query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return QUERIES[arguments.name](spark, arguments.data_dir)


def _run_sql(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    register_folder(spark, arguments.data_dir)
    ViewStore(spark, arguments.data_dir).register()
    return spark.sql(arguments.text)


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.name]
    options = {
        name: value for name, value in vars(arguments).items() if name in JOB_OPTIONS
    }
    parameters = inspect.signature(job).parameters
    if unknown := options.keys() - parameters:
        raise SystemExit(f"{arguments.name} does not take {_to_cli_flag(min(unknown))}")
    required = {
        name for name, param in parameters.items() if param.default is param.empty
    }
    if missing := required.intersection(JOB_OPTIONS) - options.keys():
        raise SystemExit(f"{arguments.name} needs {_to_cli_flag(min(missing))}")
    return job(spark, arguments.source, arguments.output_dir, **options)


def _to_cli_flag(option: str) -> str:
    return "--" + option.replace("_", "-")


def _print_index(title: str, functions: dict[str, Callable]) -> None:
    print(title)
    for name, function in functions.items():
        print(f"  {name:36} {inspect.getdoc(function).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyglass", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries and jobs")

    query = subparsers.add_parser(
        "query", help="compute one result, and show or write it"
    )
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.set_defaults(run=_run_query)

    sql = subparsers.add_parser(
        "sql", help="run Spark SQL on the tables and views of a data folder"
    )
    sql.add_argument("text")
    sql.set_defaults(run=_run_sql, name="result")

    for subparser in (query, sql):
        subparser.add_argument("data_dir", help="the folder that holds <table>.parquet")
        subparser.add_argument(
            "--output", help="write all rows to a subfolder of this folder"
        )
        subparser.add_argument("--format", choices=WRITERS, default="parquet")

    job = subparsers.add_parser("job", help="run a job that writes to an output folder")
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument(
        "source", help="a data folder, or the CSV or SQLite files to ingest"
    )
    job.add_argument("output_dir")
    for option, settings in JOB_OPTIONS.items():
        job.add_argument(_to_cli_flag(option), default=argparse.SUPPRESS, **settings)
    job.set_defaults(run=_run_job)
    return parser
