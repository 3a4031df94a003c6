"""Job registry. A job takes a SparkSession and a source directory, and returns a DataFrame."""

import inspect
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "plans",
    "ingest",
    "layers",
    "warehouse",
    "quality",
    "costing",
    "analytics",
    "forecasting",
    "models",
    "recommend",
    "incremental",
    "streaming",
)


def discover_jobs(
    packages: Sequence[str] = PACKAGES,
) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in each package's `jobs` module, keyed by name."""
    modules = [import_module(f"chandlery.{package}.jobs") for package in packages]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }
