"""Registry of query entry points that take a SparkSession and a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

PACKAGES = (
    "plans.staging",
    "plans.raw",
    "plans.clean",
    "plans.quality",
    "plans.bi",
    "plans.delivery",
    "plans.buyers",
    "plans.geography",
    "plans.models",
    "plans.warehouse",
    "streaming",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [import_module(f"orderloom.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
