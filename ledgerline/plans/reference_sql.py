"""Reference SQL (DuckDB dialect) for the reports whose result plain SQL can state.

Each ``sql/<name>.sql`` file computes the same rows as the job of that name, over the input
tables registered as views under their own names. The tests compare both. Steps that several queries
share, such as a cleaned feed, are files in ``sql/parts``; ``{{name}}`` stands for their text.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    parts = {p.stem: p.read_text().split("\n", 1)[1].rstrip("\n") for p in (SQL_DIR / "parts").glob("*.sql")}

    def whole(text: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda m: whole(parts[m[1]]), text)

    return {p.stem: whole(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
