"""Load the DuckDB reference queries stored alongside the jobs to cross-check their results.

The queries favour readability over speed and may declare dependencies in a ``-- uses:`` line.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a reference query with this name exists."""
    return name in _SQL_FILES


def duckdb_sql(name: str) -> str:
    """Build a self-contained query over the input table views. It returns naive UTC timestamps."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        directives = re.findall(
            r"^-- uses: (.*)$", _SQL_FILES[current].read_text(), re.MULTILINE
        )
        dependencies[current] = re.findall(r"\w+", " ".join(directives))
        pending += [dep for dep in dependencies[current] if dep not in dependencies]
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_SQL_FILES[cte_name].read_text()})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
