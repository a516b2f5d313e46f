"""Reference DuckDB SQL defining the result of each exact query under the default settings.

The statements are written for clarity on small data and share no code with the Spark plans, so
they serve as an independent test oracle. Each file declares its dependencies in a `-- uses:` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_sql_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def _build_dependency_graph(name: str) -> dict[str, list[str]]:
    uses_lines = re.findall(
        r"^-- uses: (.+)$", _load_sql_statements()[name], re.MULTILINE
    )
    graph = {
        name: [dependency for line in uses_lines for dependency in line.split(", ")]
    }
    for dependency in graph[name]:
        graph |= _build_dependency_graph(dependency)
    return graph


def build_sql_definition(name: str) -> str:
    """Build a self-contained SQL statement over views named after the input tables."""
    cte_names = TopologicalSorter(_build_dependency_graph(name)).static_order()
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{_load_sql_statements()[cte]})" for cte in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    """Return whether the query `name` has a reference SQL statement."""
    return name in _load_sql_statements()
