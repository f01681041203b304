"""DuckDB reference implementations of the queries, used to independently verify their results.

The statements in ``sql/`` read views named after the input tables. They use joins and decimals
where the Spark jobs use faster techniques, and return timezone-naive UTC timestamps. ``{{name}}``
includes the statement with that name as a subquery.
"""

from __future__ import annotations

import re
from importlib.resources import files


def load_duckdb_sql(name: str) -> str:
    """Load the named SQL statement with all includes expanded."""
    return expand_includes(
        (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")
    )


def expand_includes(statement: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{load_duckdb_sql(match[1])})", statement
    )
