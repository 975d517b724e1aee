"""Reference SQL that states what a job returns, for checking it.

Each ``sql/<job>.sql`` file is a plain SQL statement over the source tables
(registered as views under their own names) that computes the same rows as
the job of that name in ``trailhead.plans.catalog``, written in the direct
join-then-rank form rather than the job's optimized plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def reference_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
