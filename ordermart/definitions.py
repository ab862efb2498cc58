"""Reference SQL definitions of the queries, used to validate their results against DuckDB.

Each package stores them in its ``sql`` directory, one file per result. They favour readability
over scalability. A ``$name`` placeholder references the SQL file of that name.
"""

from functools import cache
from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether a SQL definition exists for ``name``."""
    return name in _SQL_FILES


def expand_sql_references(sql: str) -> str:
    """Replace each ``$name`` placeholder in ``sql`` with its definition as a subquery."""
    template = Template(sql)
    return template.substitute(
        {name: f"(\n{definition(name)})" for name in template.get_identifiers()}
    )


@cache
def definition(name: str) -> str:
    """Return the fully expanded SQL for ``name``; it reads views named after the source tables."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))
