"""Reference SQL of the report queries, one ``sql/<job function>.sql`` file each.

Each file states in plain SQL (subquery form, over the tables registered under their
own names) what the job function of the same name returns; the tests run both and
compare the results.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def available() -> list[str]:
    """Names of the job functions that have reference SQL."""
    return sorted(n[:-4] for n in os.listdir(SQL_DIR) if n.endswith(".sql"))


def reference_sql(function_name: str) -> str | None:
    path = os.path.join(SQL_DIR, f"{function_name}.sql")
    if not os.path.exists(path):
        return None
    with open(path, encoding="utf-8") as fh:
        return fh.read()
