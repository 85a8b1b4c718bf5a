"""Load the reference SQL (DuckDB dialect) that defines each query's expected result.

The statements live in the ``sql`` folder next to each ``queries`` module. They are written for
clarity rather than scale, and the tests compare the Spark jobs against them. A statement
declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def build_query_sql(name: str) -> str:
    """Return the named statement, ready to run against views of the source tables."""
    return prepend_ctes(_read_statement(name))


def prepend_ctes(statement: str) -> str:
    """Prepend a statement's direct and transitive dependencies as common table expressions."""
    definitions: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in ", ".join(_USES_PATTERN.findall(sql)).split(", "):
            if name and name not in definitions:
                collect_dependencies(_read_statement(name))
                definitions[name] = _read_statement(name)

    collect_dependencies(statement)
    if not definitions:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in definitions.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"


def _read_statement(name: str) -> str:
    return statement_files()[name].read_text(encoding="utf-8")
