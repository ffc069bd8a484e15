"""Reference implementations of the jobs in DuckDB SQL. Tests compare each job with its SQL file.

Each file is a single SELECT over the stored tables and the files listed in its `uses:` header.
The service date is the single row of `chosen_dates`.
"""

import re
from collections.abc import Mapping
from graphlib import TopologicalSorter
from importlib.resources import files


def list_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    entries = files(__package__).iterdir()
    return {
        entry.name.removesuffix(".sql")
        for entry in entries
        if entry.name.endswith(".sql")
    }


def _read_sql(name: str) -> str:
    return (files(__package__) / f"{name}.sql").read_text(encoding="utf-8")


def _parse_header(sql: str, label: str) -> list[str]:
    return " ".join(re.findall(rf"^-- {label}: (.*)", sql, re.MULTILINE)).split()


def build_query(name: str, overrides: Mapping[str, str] | None = None) -> str:
    """Build a self-contained query. `overrides` maps dependency names to replacement SQL.

    A `dates:` header names the definition that replaces `chosen_dates`. A `tables:` header names
    a file of CTEs (`name AS (...)`) that shadow stored tables.
    """
    main_sql = _read_sql(name)
    sql_by_name = {
        "chosen_dates": _read_sql(dates_name)
        for dates_name in _parse_header(main_sql, "dates")
    }
    sql_by_name.update(overrides or {})
    dependencies: dict[str, list[str]] = {}
    pending = _parse_header(main_sql, "uses")
    while pending:
        if (dep := pending.pop()) not in dependencies:
            sql_by_name[dep] = sql_by_name.get(dep) or _read_sql(dep)
            dependencies[dep] = _parse_header(sql_by_name[dep], "uses")
            pending += dependencies[dep]
    ctes = [
        f"{dep} AS (\n{sql_by_name[dep]}\n)"
        for dep in TopologicalSorter(dependencies).static_order()
    ]
    ctes = [
        *map(_read_sql, _parse_header(main_sql, "tables")),
        *ctes,
        f"result AS (\n{main_sql})",
    ]
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM result"
