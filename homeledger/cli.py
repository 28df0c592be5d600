"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import dataclasses
import datetime
import inspect
from collections.abc import Sequence

from homeledger.catalog import JOBS, Job
from homeledger.config import DEFAULT_CONFIG
from homeledger.session import build_session

_OPTION_TYPES = {int: int, float: float, datetime.date: datetime.date.fromisoformat}


def _add_job_options(command: argparse.ArgumentParser, job: Job) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = "--" + name.replace("_", "-")
        if name == "tables":
            command.add_argument(
                name,
                nargs="+",
                metavar="data_dir",
                help="folders to look for the input tables in",
            )
        elif parameter.default is parameter.empty:
            command.add_argument(name)
        elif name == "config":
            command.add_argument(
                "--date-formats",
                nargs="+",
                metavar="FORMAT",
                help="such as yyyy-M-d M/d/yyyy",
            )
        elif name == "months":
            command.add_argument(
                option,
                nargs="+",
                metavar="YYYYMM",
                help="default: all that are present",
            )
        else:
            help_text = (
                None if parameter.default is None else f"default: {parameter.default}"
            )
            command.add_argument(
                option,
                type=_OPTION_TYPES.get(type(parameter.default), str),
                help=help_text,
            )
    command.add_argument(
        "--result",
        metavar="PATH",
        help="write the result as Parquet to this new folder",
    )
    command.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows of the result to print",
    )
    command.add_argument("--master", help="Spark master, unless spark-submit sets it")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        "homeledger", description="Jobs for real-estate listing data."
    )
    commands = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name,
            help=summary,
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_options(command, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, optionally write its result as Parquet, and print the first rows."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    result_path = options.pop("result", None)
    rows_to_show = options.pop("show")
    if "date_formats" in options:
        options["config"] = dataclasses.replace(
            DEFAULT_CONFIG, date_formats=tuple(options.pop("date_formats"))
        )

    spark = build_session(options.pop("master", None))
    result = job(spark, **options)
    if result_path:
        result.write.parquet(result_path)
        result = spark.read.parquet(result_path)
    if rows_to_show:
        result.show(rows_to_show, truncate=40)
