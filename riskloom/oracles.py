"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL over the input tables can state.

Each file sits beside the code of its query and is named for what it computes.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

SQL_FILES = {
    "late_requests_by_site": os.path.join(_HERE, "plans", "late_requests_by_site.sql"),
    "resolve_thresholds": os.path.join(_HERE, "plans", "resolved_thresholds.sql"),
}


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    with open(SQL_FILES[name], encoding="utf-8") as fh:
        return fh.read()
