"""Reference SQL for the table queries, as an independent statement of their results.

Each ``sql/<query>.sql`` file states, in plain SQL over the stored tables
(``presence_log``, ``watchlist``, ``presence_lines``), what the query of the
same name in :mod:`copresence.plans.tables` returns.  They are written the
obvious way (row numbers, correlated ``EXISTS``) rather than the scalable way,
so tests can check the Spark plans against them with an embedded SQL engine.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_sql(name: str) -> str:
    """The reference SQL of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
