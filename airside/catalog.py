"""Registry of the queries that run on a data directory, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = "plans ingest models quality analytics streaming learning steps".split()


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in the ``queries`` modules, keyed by name.

    Each function takes a SparkSession and a data directory.
    """
    modules = [import_module(f"airside.{package}.queries") for package in _PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
