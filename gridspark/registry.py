"""Registry of built-in queries: the public functions of each package's `queries` module."""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

_PACKAGES = ("models", "plans", "quality", "reports", "forecasting", "streaming")


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions by name. Each takes a session and a folder of input tables."""
    modules = (
        import_module(f"{__package__}.{package}.queries") for package in _PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
