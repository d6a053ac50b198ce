"""Independent reference implementations of each job in plain DuckDB SQL over the input tables, used by tests.

``<name>.sql`` contains one SELECT. A ``-- uses: a, b`` directive makes other statements available to it as CTEs.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_USES_DIRECTIVE_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements in this package."""
    return {path.stem for path in Path(__file__).parent.glob("*.sql")}


def load_statement(name: str, extra_dirs: Sequence[Path] = ()) -> str:
    """Build one query from the named statement and its dependencies, searching this package and then ``extra_dirs``."""
    search_dirs = [Path(__file__).parent, *extra_dirs]
    cte_bodies: dict[str, str] = {}

    def add_with_dependencies(statement: str) -> None:
        if statement in cte_bodies:
            return
        files = [
            path
            for directory in search_dirs
            if (path := directory / f"{statement}.sql").exists()
        ]
        if not files:
            raise FileNotFoundError(f"there is no statement called {statement}")
        body = files[0].read_text(encoding="utf-8")
        for directive in _USES_DIRECTIVE_PATTERN.findall(body):
            for dependency in directive.split(", "):
                add_with_dependencies(dependency)
        cte_bodies[statement] = body

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{statement} AS MATERIALIZED (\n{body})"
        for statement, body in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
