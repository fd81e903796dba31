"""Plain SQL statements of what the deterministic jobs return.

Each ``<job>.sql`` file is the final SELECT of one job, written against the
raw tables as named views and the shared definitions in ``common.sql``. They
state the results independently of the Spark plans (in DuckDB's dialect) and
are what the tests compare the jobs with.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def statement(name: str) -> str:
    """The full statement of job ``name``: shared definitions plus its SELECT."""
    return (_HERE / "common.sql").read_text() + "\n" + (_HERE / f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "common")
