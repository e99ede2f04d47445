"""The named queries: the public functions of each package's ``queries`` module."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

AREAS = (
    "ingest",
    "staging",
    "marts",
    "quality",
    "monitoring",
    "analytics",
    "learning",
    "plans",
    "streaming",
)


def get_area_queries(area: str) -> dict[str, Query]:
    """One package's queries by name. Each takes a session and the folder of a dataset."""
    module = import_module(f"tapemill.{area}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Every query by name."""
    return {
        name: query for area in AREAS for name, query in get_area_queries(area).items()
    }
