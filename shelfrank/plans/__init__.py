"""Predefined queries over a directory of the shop's Parquet tables.

Every public function in these modules takes ``(spark, data_dir)`` and returns a DataFrame. Any
tables, models and checkpoints are written to scratch space, which is removed when the session
ends. To persist them, run the query inside ``shop.working_in``.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    "scoring",
    "training",
    "evaluation",
    "features",
    "text",
    "preparation",
    "deliveries",
    "maintenance",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{name}") for name in _MODULES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
