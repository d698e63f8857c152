"""Command-line interface. Each job's keyword-only parameters are exposed as CLI options."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import get_args

from pyspark.sql import SparkSession

from splitbook.jobs import JOBS, Job
from splitbook.session import build_session
from splitbook.sources.tables import write_table
from splitbook.sources.workspace import discarding_intermediates

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}
_LOCATION_HELP = "a folder, or catalog:<database>"


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Parse the arguments and run the selected job in its own Spark session."""
    args = parse_arguments(argv, jobs)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("splitbook").setLevel(logging.INFO)
    with build_session() as spark:
        run(spark, args, jobs)


def run(
    spark: SparkSession, args: argparse.Namespace, jobs: Mapping[str, Job] = JOBS
) -> None:
    """Run a job, write or preview its result, and clean up intermediate data."""
    job = jobs[args.job]
    options = {
        option.name: getattr(args, option.name) for option in _get_job_options(job)
    }
    with discarding_intermediates(spark):
        result = job(spark, args.source, **options)
        if args.output:
            write_table(result, args.output, args.job)
        else:
            result.show(args.rows, truncate=40)


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS
) -> argparse.Namespace:
    """Parse command-line arguments, exiting with a usage message if they are invalid."""
    parser = argparse.ArgumentParser(
        prog="splitbook", description="Run a job on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in sorted(jobs.items()):
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("source", help=f"where the tables are: {_LOCATION_HELP}")
        for option in _get_job_options(job):
            _add_option(subparser, option)
        subparser.add_argument(
            "--output", help=f"store the returned rows here: {_LOCATION_HELP}"
        )
        subparser.add_argument(
            "--rows", type=int, default=30, help="otherwise show so many of them"
        )

    args = parser.parse_args(argv)
    if args.output and args.output == getattr(args, "target", None):
        parser.error(
            "--output must differ from --target, where the job keeps its own tables"
        )
    return args


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def _add_option(parser: argparse.ArgumentParser, option: inspect.Parameter) -> None:
    flag = "--" + option.name.replace("_", "-")
    option_type, *_ = get_args(option.annotation) or [option.annotation]
    if option.name == "target":
        # Required because the default is a new temp directory that the next run could not find.
        parser.add_argument(flag, required=True, help="where the job keeps its tables")
    elif option_type is bool:
        parser.add_argument(flag, action="store_true")
    else:
        converter = _TYPE_PARSERS.get(option_type, option_type)
        parser.add_argument(
            flag, type=converter, default=option.default, help="default: %(default)s"
        )
