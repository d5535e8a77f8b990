"""Reference SQL (DuckDB dialect) stating what the deterministic queries return.

Each ``sql/<query>.sql`` file is an independent formulation of one query
over views named after the landed tables.  ``{other}`` inside a file stands
for the SQL of query ``other`` as a subquery; files whose name starts with
``_`` are shared parts, not queries.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_REF = re.compile(r"\{([a-z_]+)\}")


def raw_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}


def expand(name: str, texts: dict[str, str]) -> str:
    def sub(match: re.Match) -> str:
        return expand(match.group(1), texts).rstrip().rstrip(";")
    return _REF.sub(sub, texts[name])


def all_sql() -> dict[str, str]:
    """Every query's reference SQL with references to other queries inlined."""
    texts = raw_sql()
    return {name: expand(name, texts) for name in texts if not name.startswith("_")}
