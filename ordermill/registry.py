"""Registry of the queries that can be run by name against a source directory."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "models",
    "quality",
    "reports",
    "incremental",
    "streaming",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Collect the public DataFrame-returning functions of each package's ``queries`` module, keyed by name."""
    modules = [import_module(f"ordermill.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }
