"""Registry of queries and their reference SQL statements, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterfold.queries import (
    intake,
    learned,
    linking,
    loading,
    matching,
    merging,
    quality,
    serving,
    steps,
    streams,
)

_MODULES = (
    loading,
    intake,
    matching,
    merging,
    quality,
    serving,
    linking,
    streams,
    learned,
    steps,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: value
    for module in _MODULES
    for name, value in vars(module).items()
    if inspect.isfunction(value)
    and inspect.getmodule(value) is module
    and not name.startswith("_")
}

STATEMENTS: dict[str, str] = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}
