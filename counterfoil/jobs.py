"""Job registry. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache

from pyspark.sql import DataFrame

# Packages scanned for reconciliation jobs.
_JOB_PACKAGES = (
    "accounting",
    "estimates",
    "incremental",
    "learning",
    "payments",
    "plans",
    "proposals",
    "quality",
    "sinks",
    "streaming",
    "suppliers",
)


def _iter_job_modules() -> Iterator[pkgutil.ModuleInfo]:
    for name in _JOB_PACKAGES:
        package = importlib.import_module(f"{__package__}.{name}")
        yield from pkgutil.iter_modules(package.__path__, f"{package.__name__}.")


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover all jobs and return them keyed by name, in package order."""
    jobs = {}
    for module_info in _iter_job_modules():
        for name, function in vars(importlib.import_module(module_info.name)).items():
            is_public_module_function = (
                inspect.isfunction(function)
                and function.__module__ == module_info.name
                and not name.startswith("_")
            )
            if is_public_module_function and list(
                inspect.signature(function).parameters
            )[:2] == ["spark", "data_dir"]:
                jobs[name] = function
    return jobs


def get_job_description(job: Callable[..., DataFrame]) -> str:
    """Return the first paragraph of the job's docstring as a single line."""
    return inspect.getdoc(job).partition("\n\n")[0].replace("\n", " ")
