"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.queries import (
    distributions,
    effects,
    evaluation,
    genres,
    ingest,
    learning,
    profiles,
    splits,
    streams,
    studies,
)

_TOPIC_MODULES = (
    ingest,
    profiles,
    genres,
    distributions,
    splits,
    effects,
    evaluation,
    learning,
    studies,
    streams,
)


class Query(NamedTuple):
    """A query's function, summary and optional DuckDB definition."""

    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return a query for each public function in the topic modules, keyed by name in definition order."""
    return {
        name: Query(
            function,
            inspect.getdoc(function),
            getattr(module, f"{name.upper()}_SQL", None),
        )
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
