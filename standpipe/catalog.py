"""The jobs that run on a data folder, found by their ``run_`` prefix."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from standpipe import models, plans, streaming

JOB_PREFIX = "run_"


def discover_table_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Every job that takes a session and a data folder, by name."""
    jobs = {}
    for package in (plans, models, streaming):
        for found in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            module = importlib.import_module(found.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if name.startswith(JOB_PREFIX):
                    jobs[name.removeprefix(JOB_PREFIX)] = function
    return jobs
