"""Registry of built-in queries. Each takes a SparkSession and a directory of source tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

# Packages that contain a ``queries`` module.
QUERY_PACKAGES = (
    "operators.audit",
    "operators.baskets",
    "operators.experiments",
    "operators.feed",
    "operators.inventory",
    "operators.kpis",
    "operators.loyalty",
    "operators.models",
    "operators.sales",
    "operators.star",
    "plans",
    "streaming",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module, keyed by name."""
    modules = [
        import_module(f"tillroll.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
