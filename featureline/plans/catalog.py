"""Registry of the jobs exposed by the CLI."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from featureline import plans

Job = Callable[..., DataFrame]

_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function as a CLI command. Its parameters after the SparkSession become the command's arguments."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all jobs and return them by name, sorted by the module that defines them."""
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        importlib.import_module(module.name)
    return dict(sorted(_JOBS.items(), key=lambda item: item[1].__module__))
