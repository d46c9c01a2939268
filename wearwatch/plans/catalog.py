"""Discovery of named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wearwatch.plans import (
    evaluation,
    preparation,
    profiling,
    reports,
    service,
    streams,
    training,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    profiling,
    preparation,
    training,
    evaluation,
    reports,
    service,
    uploads,
    streams,
)


def named_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
