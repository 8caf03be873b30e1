"""Independent DuckDB reference statements for cross-checking query results.

Each is a ``.sql`` file next to its query. An optional first line, ``-- with: a, b``, declares
dependencies on other files, which are included as CTEs.
"""

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"\A-- with: (.*)\n")


def list_statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file path."""
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def load_statement(name: str) -> str:
    """Load a statement with its dependencies as CTEs, so it reads only the recorded tables."""
    files, cte_bodies = list_statement_files(), {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        dependency_match = _DEPENDENCY_PATTERN.match(sql)
        for dependency in dependency_match[1].split(", ") if dependency_match else ():
            add_cte(dependency)
        cte_bodies.setdefault(cte_name, _DEPENDENCY_PATTERN.sub("", sql))

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
