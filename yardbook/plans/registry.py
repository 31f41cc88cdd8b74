"""Registry of predefined queries for the command line."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

AREAS = (
    "dashboard",
    "reports",
    "history",
    "acquisition",
    "market",
    "estimates",
    "live",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Collect the public DataFrame-returning functions in each ``queries`` module, keyed by name."""
    modules = (import_module(f"yardbook.plans.{area}.queries") for area in AREAS)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
