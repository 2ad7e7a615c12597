"""Reference SQL for the jobs, as plain SQL over the warehouse tables registered as views.

Each ``sql/<job>.sql`` states what the job of that name returns, written
independently of its DataFrame plan, so the two can be compared. A file may
include another with ``{{name}}``; ``load`` expands includes.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL of job ``name`` with includes expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load(m.group(1)).strip().rstrip(";"), text).strip().rstrip(";")
