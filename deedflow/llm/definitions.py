"""Load the reference DuckDB SQL that defines the expected output of some text queries."""

import inspect
from collections.abc import Callable
from pathlib import Path


def read_query_sql(query: Callable, name: str | None = None) -> str | None:
    """Read ``<name>.sql`` next to the query's module, if any. ``name`` defaults to the query's."""
    sql_path = Path(inspect.getfile(query)).with_name(f"{name or query.__name__}.sql")
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
