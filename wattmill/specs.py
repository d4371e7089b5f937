"""Reference SQL queries for validating job results against a second engine.

Each query is stored in a `sql` directory next to its job's code and is written for DuckDB, over
views named after the source tables. A first line of `-- uses: a, b` declares dependencies on
other queries, whose results can then be read as tables.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.rglob("*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _resolve_build_order(name: str) -> list[str]:
    header = _load_statements()[name].partition("\n")[0]
    direct_deps = (
        header.removeprefix(_DEPENDENCY_PREFIX).split(",")
        if header.startswith(_DEPENDENCY_PREFIX)
        else []
    )
    all_deps = [
        step for dep in direct_deps for step in _resolve_build_order(dep.strip())
    ]
    return [*dict.fromkeys(all_deps), name]


def has_spec(name: str) -> bool:
    """Return whether a job has a reference SQL query."""
    return name in _load_statements()


def spec_sql(name: str) -> str:
    """Build a self-contained reference query for a job, with its dependencies as CTEs."""
    ctes = [
        f"{step} AS MATERIALIZED (\n{_load_statements()[step]})"
        for step in _resolve_build_order(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
