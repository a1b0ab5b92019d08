"""Predefined queries and jobs over a data folder, each a function of ``(spark, data_dir)``.

Jobs that write output use a new folder under ``spark.checkpoint.dir``. Each ``*_SQL`` constant is a reference
implementation of its query in plain DuckDB SQL and is not designed to scale. The tests compare the two results.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_GROUPS = (
    "work_queues",
    "progress",
    "durations",
    "log_checks",
    "file_checks",
    "table_checks",
    "status_upkeep",
    "planning",
    "finishing",
    "dumps",
    "moves",
    "live",
)


def discover_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in ``module`` whose parameters are exactly ``(spark, data_dir)``."""
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{group}") for group in QUERY_GROUPS)
    return {
        name: query
        for module in modules
        for name, query in discover_queries(module).items()
    }
