"""Reference SQL of the jobs, for checking them with an independent engine.

Each `sql/NAME.sql` states in plain SQL what job NAME returns, over the
landed tables registered as views under their own names.  `{{other}}` inlines
the text of `sql/other.sql`.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@cache
def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
