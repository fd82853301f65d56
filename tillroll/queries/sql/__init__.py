"""DuckDB reference SQL for the queries, written for clarity rather than scale.

The tests compare each Spark query with the SQL file of the same name. A file declares the shared
CTEs it depends on in a ``-- uses:`` line; these are stored in ``steps/``. The statements assume
non-empty tables and mask PII with the salt used by the tests.
"""

from __future__ import annotations

import re
from importlib.resources import files


def _resolve_steps(statement: str, ctes: dict[str, str]) -> dict[str, str]:
    for dependencies in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE):
        for cte_name in dependencies.split(", "):
            if cte_name not in ctes:
                cte_sql = (files(__name__) / "steps" / f"{cte_name}.sql").read_text(
                    "utf-8"
                )
                _resolve_steps(cte_sql, ctes)[cte_name] = cte_sql
    return ctes


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    file_names = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql") for name in file_names if name.endswith(".sql")
    )


def load(name: str) -> str:
    """Load a query and its CTEs as one statement over views named after the input tables."""
    statement = (files(__name__) / f"{name}.sql").read_text("utf-8")
    ctes = ",\n".join(
        f"{cte_name} AS (\n{cte_sql})"
        for cte_name, cte_sql in _resolve_steps(statement, {}).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if ctes else statement
