"""Registry of named queries, discovered from the public functions of each ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "operators",
    "reports",
    "quality",
    "engagement",
    "competition",
    "rotation",
    "incremental",
    "streaming",
    "graph",
    "sketches",
    "learning",
    "fairplay",
)

Query = Callable[..., DataFrame]


def get_public_functions(module: ModuleType) -> dict[str, Query]:
    """Return a module's public functions in definition order, excluding imported ones."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries(*areas: str) -> dict[str, Query]:
    """Return the queries in ``areas`` (default: all). Each takes a SparkSession and data directory."""
    modules = (import_module(f"matchlytics.{area}.queries") for area in areas or AREAS)
    return {
        name: query
        for module in modules
        for name, query in get_public_functions(module).items()
    }
