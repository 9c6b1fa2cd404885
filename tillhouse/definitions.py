"""Reference SQL queries for the jobs, in the DuckDB dialect.

Each query is stored in the ``sql`` folder of its job's package. They document the expected output, and tests
compare the Spark jobs against them. A ``{{name}}`` placeholder inlines another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def get_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained query over the input tables, with placeholders expanded."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{get_sql_definition(match[1])})", template
    )
