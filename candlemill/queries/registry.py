"""Registry used by the CLI to look up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from candlemill.queries import (
    catalog,
    daily,
    downloads,
    files,
    fitted,
    health,
    screens,
    series,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    daily,
    catalog,
    downloads,
    files,
    upkeep,
    health,
    series,
    screens,
    fitted,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for `query`, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
