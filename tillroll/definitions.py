"""Reference SQL definitions that the tests validate the Spark jobs against.

Each definition is a DuckDB query in the `sql` directory of its job's package. A `$name`
placeholder expands to another definition as a subquery.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Return whether the job has a SQL definition."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a job's SQL as a single query over the shop tables, expanding placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8").strip())
    subqueries = {
        ref: f"({load_sql_definition(ref)})" for ref in template.get_identifiers()
    }
    return template.substitute(subqueries)
