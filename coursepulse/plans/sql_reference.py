"""Reference SQL of the jobs, for checking them against another engine.

Each ``sql/<job>.sql`` states in standard SQL what the job of that name
returns, over views named after the portal tables. NULL placement and
decimal rounding are spelled out so engines agree.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
