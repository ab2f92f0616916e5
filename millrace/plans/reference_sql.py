"""Reference SQL for DuckDB, stating independently what some queries return.

Each ``sql/<query>.sql`` file is the final part of one statement; it is prefixed
with the shared common table expressions of ``sql/event_table.sql`` (typed rows,
reasons, valid rows, the stored event table and its signals). The statements
read the plant tables as views named ``plant_events``, ``signal_hourly`` and
``plant_edges``. Tests compare each query with its statement.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")
_BASE = "event_table"


def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip()


def reference_sql() -> dict[str, str]:
    """One complete DuckDB statement per query that has a reference."""
    base = _read(_BASE)
    out = {}
    for fname in sorted(os.listdir(SQL_DIR)):
        name, ext = os.path.splitext(fname)
        if ext != ".sql" or name == _BASE:
            continue
        body = _read(name)
        out[name] = f"WITH {base}\n{body}"
    return out
