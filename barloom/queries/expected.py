"""Build the reference SQL that defines a query's expected result.

A file's ``-- uses:`` line lists the SQL files it depends on, which are included as CTEs.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_expected_sql(name: str) -> bool:
    """Return whether reference SQL exists for the query ``name``."""
    return name in _FILES


def expected_sql(name: str) -> str:
    """Build one DuckDB query for ``name``. Input tables must be registered by their own names."""
    dependencies, pending = {}, [name]
    while pending:
        cte_name = pending.pop()
        uses_match = re.search(r"^-- uses: (.+)$", _read_sql(cte_name), re.MULTILINE)
        dependencies[cte_name] = uses_match[1].split(", ") if uses_match else []
        pending += [dep for dep in dependencies[cte_name] if dep not in dependencies]
    ctes = (
        f"{cte_name} AS (\n{_read_sql(cte_name)})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def _read_sql(name: str) -> str:
    return _FILES[name].read_text(encoding="utf-8")
