"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from emberline.queries import (
    evaluation,
    feature_tables,
    features,
    loading,
    models,
    quality,
    records,
    repair,
    reports,
    streams,
    weather,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    quality,
    repair,
    features,
    feature_tables,
    weather,
    reports,
    records,
    evaluation,
    models,
    streams,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
