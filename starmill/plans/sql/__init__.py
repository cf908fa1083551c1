"""Reference DuckDB SQL queries that compute each job's expected output from the input tables.

The queries favour readability over speed and share no code with the jobs, so tests can compare the
two implementations. A ``-- uses: a, b`` line includes CTE definitions from ``shared/``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def list_sql_jobs() -> list[str]:
    """Return the names of the jobs that have a reference query."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def load_statement(job: str) -> str:
    """Load the job's reference query and prepend the shared CTEs it uses."""
    body = (_SQL_DIR / f"{job}.sql").read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{sql})"
        for name, sql in _resolve_shared_definitions(body).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if ctes else body


def _resolve_shared_definitions(sql: str) -> dict[str, str]:
    definitions = {}
    for names in re.findall(r"(?m)^-- uses: (.+)$", sql):
        for name in names.split(", "):
            definition = (_SQL_DIR / "shared" / f"{name}.sql").read_text(
                encoding="utf-8"
            )
            definitions |= _resolve_shared_definitions(definition) | {name: definition}
    return definitions
