"""DuckDB reference SQL for the queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file computes the same rows as the Spark query of that
name, over the landed tables registered as views under their table names.
The tests run both and compare; the SQL is a specification, not an execution
path.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``{query name: SQL text}`` for every reference SQL file."""
    folder = resources.files("strata.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
