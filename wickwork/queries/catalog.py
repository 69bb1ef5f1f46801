"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wickwork.queries import (
    archive,
    calendar,
    dashboards,
    downloads,
    models,
    quality,
    risk,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    downloads,
    archive,
    quality,
    warehouse,
    dashboards,
    risk,
    calendar,
    models,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return all functions defined in the query modules with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
