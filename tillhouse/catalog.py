"""Job registry. Every public function defined in a `jobs` module is a job."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "ingest",
    "quality",
    "star",
    "marts",
    "incremental",
    "streaming",
    "audits",
    "analytics",
    "inventory",
    "baskets",
    "models",
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs by name. Each takes a session and an extract path and returns a DataFrame."""
    modules = [import_module(f"{__package__}.{area}.jobs") for area in AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_job_area(job: Callable[..., DataFrame]) -> str:
    """Return the name of the subpackage that defines the job."""
    return job.__module__.split(".")[1]
