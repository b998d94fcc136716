"""Registry of jobs that can be run by name."""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
_JobT = TypeVar("_JobT", bound=Job)

_jobs: dict[str, Job] = {}


def job(function: _JobT) -> _JobT:
    """Register a function taking ``(spark, data_dir)`` as a CLI job under its own name."""
    _jobs[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for package in map(import_module, ("tallymill.plans", "tallymill.streaming")):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            import_module(module.name)
    return dict(sorted(_jobs.items()))
