"""Registry of queries and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from tallyhouse.queries import (
    accounting,
    consolidation,
    counts,
    files,
    history,
    predictions,
    quality,
    refresh,
    sheets,
    stores,
    streams,
)

_MODULES = (
    consolidation,
    refresh,
    history,
    files,
    sheets,
    quality,
    stores,
    counts,
    accounting,
    streams,
    predictions,
)
_SQL_FOLDER = resources.files("tallyhouse.queries") / "sql"


def get_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_reference_sql() -> dict[str, str]:
    """Load the equivalent DuckDB SQL over the landed tables for each query with an exact result."""
    shared_sql = (_SQL_FOLDER / "shared_terms.sql").read_text("utf-8")
    sql_files = {name: _SQL_FOLDER / f"{name}.sql" for name in get_queries()}
    return {
        name: f"{shared_sql}\nSELECT * FROM (\n{sql_file.read_text('utf-8')})"
        for name, sql_file in sql_files.items()
        if sql_file.is_file()
    }
