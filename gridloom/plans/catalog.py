"""Lookup of predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gridloom.plans import (
    comparisons,
    edits,
    gateway,
    heatmaps,
    layouts,
    models,
    neighborhoods,
    runs,
    shapes,
    streams,
)

QUERY_MODULES = (
    heatmaps,
    layouts,
    neighborhoods,
    comparisons,
    shapes,
    edits,
    gateway,
    runs,
    streams,
    models,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
