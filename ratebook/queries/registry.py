"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratebook.queries import (
    catalog,
    claims,
    cleaning,
    loads,
    maintenance,
    models,
    prices,
    providers,
    quality,
    steps,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loads,
    maintenance,
    streams,
    quality,
    catalog,
    providers,
    prices,
    claims,
    models,
    steps,
    cleaning,
)


def get_all_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
