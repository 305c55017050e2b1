"""Registry of jobs by name, and the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from factorpanel.plans import (
    audits,
    backtests,
    ingest,
    listings,
    models,
    panels,
    prices,
    rankings,
    screening,
    stores,
    streams,
)

type Job = Callable[..., DataFrame]

JOB_MODULES = (
    listings,
    ingest,
    prices,
    panels,
    screening,
    stores,
    rankings,
    backtests,
    audits,
    streams,
    models,
)

_SQL_FOLDER = resources.files(__package__) / "sql"


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in one of :data:`JOB_MODULES`, in definition order."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS = {
    name: job for module in JOB_MODULES for name, job in discover_jobs(module).items()
}


def has_sql(name: str) -> bool:
    """Return whether the job has reference SQL; approximate jobs and most models do not."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_reference_sql(name: str) -> str:
    """Load the DuckDB query that computes the job's result from the inputs with default settings.

    An ``${other}`` placeholder references another file in ``sql`` and is expanded to a subquery.
    """
    template = (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_reference_sql(match[1])})", template
    )
