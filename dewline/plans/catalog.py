"""Catalog of the predefined queries, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from dewline import plans


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every ``queries`` module in this package, keyed by name."""
    queries = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        if module_info.ispkg:
            module = importlib.import_module(f"{module_info.name}.queries")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    queries[name] = function
    return queries
