"""Preconfigured job runs over a directory of typed tables.

A plan takes a SparkSession and that directory, supplies the parameters for the June 2024 dump, and returns the
result as a DataFrame. Any output is written to a new directory under ``spark.checkpoint.dir`` or to a scratch
database. Most plans have an equivalent DuckDB query that the tests use as a reference.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

_PLAN_MODULES = (
    "staging",
    "dumps",
    "users",
    "posts",
    "reports",
    "quality",
    "refresh",
    "streams",
    "insights",
)


def get_all_plans() -> dict[str, Plan]:
    """Return all plans, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_name}") for module_name in _PLAN_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
