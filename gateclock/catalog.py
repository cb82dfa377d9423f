"""Query discovery. A query is a public function in a package's `queries` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

QUERY_PACKAGES = (
    "operators",
    "plans",
    "sources",
    "quality",
    "reports",
    "analytics",
    "models",
    "streaming",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries by name. Each takes a session, a directory of input tables and any optional arguments."""
    modules = (
        import_module(f"gateclock.{package}.queries") for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
