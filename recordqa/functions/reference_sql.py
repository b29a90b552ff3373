"""Reference SQL kept beside the queries it states, for checking them with DuckDB."""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

SQL_FILES = {
    "unresolved_references": os.path.join(_ROOT, "sources", "unresolved_references.sql"),
    "marc_completeness": os.path.join(_ROOT, "operators", "marc_completeness.sql"),
}


def reference_sql(name: str) -> str:
    """The DuckDB SQL stating what query ``name`` returns."""
    with open(SQL_FILES[name], encoding="utf-8") as f:
        return f.read()
