"""Reference SQL definitions of the reports and jobs, used to validate their results with DuckDB.

Each definition is stored as `sql/<function name>.sql` in its function's package. It can reference
other definitions and the shared relations in `plans/sql/shared/` by file name.
"""

from __future__ import annotations

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def load_sql_definitions() -> dict[str, str]:
    """Map each definition's name to a standalone query that needs only the table and feed views."""
    definitions = _read("*/sql/*.sql")
    relations = definitions | _read("plans/sql/shared/*.sql")
    return {name: _build_standalone_query(name, relations) for name in definitions}


def _read(pattern: str) -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in sorted(_PACKAGE.glob(pattern))
    }


def _build_standalone_query(name: str, relations: dict[str, str]) -> str:
    cte_names = _resolve_dependencies(name, relations)
    if len(cte_names) == 1:
        return relations[name]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{relations[cte_name]})" for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, relations: dict[str, str]) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    references = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", relations[name])
    deps = [
        x
        for ref in references
        if ref in relations
        for x in _resolve_dependencies(ref, relations)
    ]
    return list(dict.fromkeys([*deps, name]))
