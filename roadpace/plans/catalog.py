"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from roadpace.plans import (
    alerts,
    cleaning,
    estimates,
    health,
    jobs,
    records,
    roads,
    series,
    storage,
    streams,
    traffic,
    windows,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    alerts,
    cleaning,
    estimates,
    health,
    jobs,
    records,
    roads,
    series,
    storage,
    streams,
    traffic,
    windows,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
