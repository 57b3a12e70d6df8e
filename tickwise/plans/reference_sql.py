"""Reference SQL for queries whose result plain SQL states exactly.

Each ``sql/<query>.sql`` file is written for DuckDB over the landed tables
registered as views under their own names.  Tests compare every query with
its SQL; queries whose rules need a JSON reader with the exact typing used
here, or a sequential rule, have no file.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_SQL_DIR.glob("*.sql"))}
