"""All jobs and reports, exposed as functions that take a SparkSession and a folder of tables.

Queries that write output use a new directory under ``spark.checkpoint.dir``. To choose the output
location, call the underlying job or use the command line.

Where a query can be expressed in SQL, ``sql/NAME.sql`` holds a DuckDB reference definition, written
for clarity rather than scale. The tests check each query against its definition.
"""

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from paged_events.queries import (
    deliveries,
    events,
    forecasts,
    loading,
    pages,
    planning,
    progress,
    requests,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    loading,
    planning,
    pages,
    deliveries,
    events,
    progress,
    requests,
    forecasts,
    streams,
)
_SQL_FOLDER = resources.files(__package__) / "sql"


def catalog() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql_definition(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_sql_definition(name: str) -> str:
    """Build a single SQL statement over the service's tables, with the query's dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = (_SQL_FOLDER / f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency not in ctes and has_sql_definition(dependency):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
