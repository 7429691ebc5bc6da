"""Predefined queries over a folder of recorded tables (see ``claimloom.sources.datasets``).

Every public query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that run a job
with side effects write to new zones in the shared scratch folder, so they act as a dry run and
leave the recorded data unchanged.

A ``<NAME>_SQL`` constant next to a query is an independent reference implementation in DuckDB SQL.
The tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def find_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions in this package, keyed by name."""
    module_infos = pkgutil.iter_modules(__path__, prefix=f"{__name__}.")
    modules = (import_module(module_info.name) for module_info in module_infos)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
