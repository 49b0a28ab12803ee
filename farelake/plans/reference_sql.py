"""DuckDB SQL that states what each query returns, for testing the Spark jobs.

Each ``<name>.sql`` file beside this module is one SELECT over the source
tables or over other named queries.  ``reference_sql(name)`` inlines the
queries it depends on as common table expressions, so the result runs over
the source tables alone.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent


@cache
def _body(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def _deps(name: str, known: set[str]) -> list[str]:
    body = _body(name)
    return [d for d in sorted(known) if d != name and re.search(rf"\b{d}\b", body)]


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name`` with its dependencies inlined."""
    known = set(available())
    order: list[str] = []

    def visit(n: str) -> None:
        for d in _deps(n, known):
            if d not in order:
                visit(d)
        if n not in order:
            order.append(n)

    visit(name)
    ctes = [f"{d} AS (\n{_body(d)}\n)" for d in order if d != name]
    if not ctes:
        return _body(name)
    return "WITH " + ",\n".join(ctes) + "\n" + _body(name)
