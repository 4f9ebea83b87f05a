"""The `starwright` CLI. Each job's arguments and help come from its signature and docstring."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark.sql import DataFrame, SparkSession

import starwright
from starwright import jobs
from starwright.operators.checks import QualityError, enforce_checks
from starwright.operators.profiling import count_table_rows
from starwright.runtime.scratch import releasing_scratch
from starwright.runtime.session import get_or_create_session
from starwright.sources.catalog import register_lake

_COMMANDS = {
    "load": (jobs.LOADS, "Turn raw files or source tables into stored tables."),
    "stream": (
        jobs.STREAMS,
        "Process new files and stop, or go on with --every '1 hour'.",
    ),
    "lookup": (jobs.LOOKUPS, "Fetch the rows of one session, song or film."),
    "report": (jobs.REPORTS, "Run a report over a folder of source tables."),
    "check": (
        jobs.CHECKS,
        "Run a quality report and exit with status 1 if a check fails.",
    ),
}


def query_lake(
    spark: SparkSession, lake: str, statement: str, database: str = "lake"
) -> DataFrame:
    """Run SQL against a lake or warehouse, registering each table under its directory name."""
    register_lake(spark, lake, database)
    previous_database = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database)
    try:
        return spark.sql(statement)
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


class _CollectPairs(argparse.Action):
    def __call__(self, parser, namespace, values, option_string=None):
        setattr(namespace, self.dest, dict(values))


def _get_type_parser(arg_type: type) -> Callable[[str], object]:
    return arg_type.fromisoformat if arg_type in (date, datetime) else arg_type


def _get_argument_options(annotation) -> dict:
    """Return the argparse `add_argument` options for a type annotation."""
    origin = get_origin(annotation)
    type_args = get_args(annotation)
    if origin is UnionType:
        return _get_argument_options(
            next(arg for arg in type_args if arg is not NoneType)
        )
    if origin is Mapping:

        def pair(text: str) -> tuple:
            name, value = text.split("=", 1)
            return name, _get_type_parser(type_args[1])(value)

        return {
            "type": pair,
            "nargs": "+",
            "metavar": "NAME=VALUE",
            "action": _CollectPairs,
        }
    if origin is not None:
        return {"type": _get_type_parser(type_args[0]), "nargs": "+"}
    return (
        {"action": "store_true"}
        if annotation is bool
        else {"type": _get_type_parser(annotation)}
    )


def _add_job_parser(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(job=job)
    for parameter in list(inspect.signature(job).parameters.values())[1:]:
        options = _get_argument_options(parameter.annotation)
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **options)
        else:
            flag = f"--{parameter.name.replace('_', '-')}"
            help_text = "default: %(default)s" if parameter.default else None
            parser.add_argument(
                flag, default=parameter.default, help=help_text, **options
            )
    parser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )


def build_parser(groups: Mapping[str, tuple] = _COMMANDS) -> argparse.ArgumentParser:
    """Build the parser for `sql` and for `groups`, which maps each command to (jobs, summary)."""
    parser = argparse.ArgumentParser(prog="starwright", description=starwright.__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for command, (jobs_by_name, summary) in groups.items():
        group_parser = subparsers.add_parser(command, help=summary, description=summary)
        job_subparsers = group_parser.add_subparsers(metavar="NAME", required=True)
        for name, job in jobs_by_name.items():
            _add_job_parser(job_subparsers, name, job)
    _add_job_parser(subparsers, "sql", query_lake)
    return parser


@releasing_scratch()
def main(
    argv: Sequence[str] | None = None, groups: Mapping[str, tuple] = _COMMANDS
) -> int:
    """Run a command and return its exit code: 0 on success, 1 if a quality check fails."""
    args = vars(build_parser(groups).parse_args(argv))
    command, job, num_rows, output_path = (
        args.pop(name) for name in ("command", "job", "show", "save")
    )
    spark_conf = dict(setting.split("=", 1) for setting in args.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(starwright.__name__).setLevel(logging.INFO)
    try:
        result = job(get_or_create_session(f"starwright {command}", spark_conf), **args)
        if isinstance(result, Mapping):
            result = count_table_rows(result)
        if output_path:
            result.write.parquet(output_path)
        else:
            result.show(num_rows, truncate=60)
        if command == "check":
            enforce_checks(result)
    except QualityError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
