"""Batch job registry. Each job takes a SparkSession and a directory and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from tillbook.audits import jobs as audits
from tillbook.incremental import jobs as incremental
from tillbook.models import jobs as models
from tillbook.plans import jobs as layers
from tillbook.plans import steps
from tillbook.reports import jobs as reports

Job = Callable[..., DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Job]:
    """Return a module's public functions by name, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


JOBS_BY_TOPIC = {
    "Layers": get_public_functions(layers),
    "Single steps": get_public_functions(steps),
    "Audits": get_public_functions(audits),
    "Reports": get_public_functions(reports),
    "Incremental loads": get_public_functions(incremental),
    "Models": get_public_functions(models),
}
JOBS = {name: job for jobs in JOBS_BY_TOPIC.values() for name, job in jobs.items()}


def get_job_summary(job: Callable) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0].replace("``", "")
