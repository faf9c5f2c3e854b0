"""Registry of reports and jobs by name, used by the CLI and the tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming

Job = TypeVar("Job", bound=Callable[..., DataFrame])

_job_registry: dict[str, Callable[..., DataFrame]] = {}


def job(function: Job) -> Job:
    """Register a function taking ``(spark, data_dir, ...)`` under its name and return it unchanged."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items()))


def get_reference_sql(function: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB query for a job's expected result with default arguments, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(function)).with_name(f"{function.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
