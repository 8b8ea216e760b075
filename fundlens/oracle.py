"""Oracle SQL (DuckDB dialect) stating what the feature jobs return.

Each ``operators/sql/<job>.sql`` computes one job's rows for the shipped
nightly business date, written in the plain relational form (self-joins
instead of running windows, rank instead of struct tricks) so that it checks
the Spark plans independently. The SQL reads the source tables as views
named after the tables. ``{{job}}`` in a file stands for the SQL of that job.
"""

from __future__ import annotations

import re
from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name → oracle SQL text."""
    folder = resources.files("fundlens.operators") / "sql"
    texts = {p.name[:-4]: p.read_text(encoding="utf-8")
             for p in folder.iterdir() if p.name.endswith(".sql")}

    def whole(name: str) -> str:
        return re.sub(r"\{\{(\w+)\}\}", lambda m: "\n" + whole(m[1]) + "\n", texts[name])

    return {name: whole(name) for name in texts}
