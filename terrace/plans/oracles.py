"""Reference SQL (DuckDB dialect) stating what some reports return, kept beside the code
as ``.sql`` files in ``terrace/plans/sql`` and used by the tests."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL over views named after the source tables."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as handle:
                out[name[:-4]] = handle.read()
    return out
