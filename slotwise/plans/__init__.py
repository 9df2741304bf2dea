"""Jobs: each reads the snapshot tables under a folder and returns the
result of one question as a lazy DataFrame.  Signature: ``(spark, root)``
plus keyword parameters with the documented defaults.

Reference SQL (DuckDB dialect, over views named like the tables) for a job
lives beside it as ``<job>.sql``; ``reference_sql(name)`` loads it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
