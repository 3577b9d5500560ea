"""Reference SQL definitions of the query results.

Each package stores them in its ``sql`` directory, in the DuckDB dialect. They favor clarity over scalability, and
the tests validate the Spark jobs against them. ``{{name}}`` includes another definition as a subquery.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)}}")


def load_sql_definition(name: str) -> str:
    """Load the SQL definition ``name`` with includes expanded. It expects views named after the input tables."""
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise LookupError(f"There is no SQL definition of {name}.")
    return expand_includes(path.read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named definition as a subquery."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
