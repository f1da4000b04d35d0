"""Expected query results, defined independently as DuckDB SQL over the input tables.

``sql/NAME.sql`` defines the full result of query NAME. If some columns are estimates, paths or free text,
``sql/partial/NAME.sql`` defines the remaining columns. Both can reference any ``sql/shared/VIEW.sql`` as a table.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import cache
from importlib.resources import files


def load_expected_sql(name: str) -> str:
    """Load the SQL for a query's expected result, including the shared views it depends on."""
    return with_shared_views(
        {**_load_statements("sql/partial"), **_load_statements("sql")}[name]
    )


def list_queries_with_expected_sql(partial: bool = False) -> list[str]:
    """List the queries whose expected SQL covers all columns, or only some columns if ``partial`` is true."""
    return list(_load_statements("sql/partial" if partial else "sql"))


def with_shared_views(statement: str) -> str:
    """Prepend the shared views that the statement depends on as CTEs."""
    views = _load_statements("sql/shared")
    ctes = ",\n".join(
        f"{name} AS (\n{views[name]})"
        for name in _resolve_view_dependencies(statement, views)
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement


@cache
def _load_statements(folder: str) -> dict[str, str]:
    entries = sorted(
        files(__package__).joinpath(folder).iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in entries
        if file.name.endswith(".sql")
    }


def _resolve_view_dependencies(statement: str, views: Mapping[str, str]) -> list[str]:
    """Return the names of all views the statement depends on, in topological order (dependencies first)."""
    direct_deps = [
        name
        for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", statement)
        if name in views
    ]
    return list(
        dict.fromkeys(
            name
            for view in direct_deps
            for name in (*_resolve_view_dependencies(views[view], views), view)
        )
    )
