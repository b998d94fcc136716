"""DuckDB reference queries that compute each job's expected output from the input tables.

The queries live in the ``sql`` folder next to each job and share no code with it, so tests can use
them as an independent check. Within a query, ``@name`` refers to the result of another query.
"""

from __future__ import annotations

import re
from pathlib import Path

STATEMENTS = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expected_sql(name: str) -> str:
    """Return the named query with ``@name`` references recursively inlined as subqueries."""
    sql = STATEMENTS[name].read_text(encoding="utf-8")
    return re.sub(r"@(\w+)", lambda match: f"(\n{expected_sql(match[1])})", sql)
