"""Registry of named queries: the public functions in each package's ``queries`` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_QUERY_PACKAGES = (
    "playmart.plans",
    "playmart.sources",
    "playmart.quality",
    "playmart.matching",
    "playmart.reports",
    "playmart.graphs",
    "playmart.sketches",
    "playmart.models",
    "playmart.basics",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a SparkSession and a folder and returns a DataFrame."""
    queries = {}
    for package in _QUERY_PACKAGES:
        module = import_module(f"{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries
