"""Load the DuckDB reference SQL in the `sql/` directories, which specifies each query's result.

A statement declares its dependencies in a comment line such as `-- uses: error_links`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parents[1].rglob("sql/*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in files}


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of `name` in topological order."""
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_statements()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def list_sql_names() -> list[str]:
    """Return the sorted names of all statements, including those used only as dependencies."""
    return sorted(_load_statements())


def build_equivalent_sql(name: str) -> str:
    """Build a self-contained statement over the input tables, inlining dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS (\n{_load_statements()[cte_name]})"
        for cte_name in [*_resolve_dependencies(name), name]
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
