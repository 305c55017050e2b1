"""Run a job from the command line. Options are derived from the job function's signature."""

import argparse
import inspect
import json
import logging
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from types import UnionType

from factorpanel.plans.catalog import JOBS, Job
from factorpanel.session import build_session
from factorpanel.sinks.table import Table

_OPTION_TYPES = {str: str, int: int, float: float, date: date.fromisoformat}


def _get_option_parser(annotation: object) -> Callable[[str], object]:
    """Return the parser for an option's type annotation. Lists and mappings are parsed as JSON."""
    if isinstance(annotation, UnionType):
        annotation = typing.get_args(annotation)[0]
    return _OPTION_TYPES.get(annotation, json.loads)


def _add_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    subparser.add_argument("data_dir", help="the folder of input tables")
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        subparser.add_argument(
            "--" + parameter.name.replace("_", "-"),
            type=_get_option_parser(parameter.annotation),
            default=parameter.default,
            help="default: %(default)s",
        )
    subparser.add_argument(
        "--save", metavar="PATH", help="save the result as a table at PATH"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )


def build_argument_parser(jobs: Mapping[str, Job] = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser("factorpanel", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        doc = inspect.getdoc(job).replace("``", "")
        _add_options(
            subparsers.add_parser(name, help=doc.splitlines()[0], description=doc), job
        )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Job] = JOBS) -> None:
    """Run the job specified in ``argv`` and print the first rows of its result."""
    options = vars(build_argument_parser(jobs).parse_args(argv))
    job_name, save_path, num_rows = (
        options.pop(name) for name in ("job", "save", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("factorpanel").setLevel(logging.INFO)
    spark = build_session()
    result = jobs[job_name](spark, **options)
    if save_path:
        result = Table(spark, save_path).replace(result)
    result.show(num_rows, truncate=40)
