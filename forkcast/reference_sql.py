"""Reference SQL kept beside the operators, used to test them against DuckDB.

Each ``<name>.sql`` file states, independently of the Spark plan, what the
query of that name returns, over views named after the source tables.  A
file may start its ``WITH`` list with ``@master_ctes@``, which expands to the
shared definition of the master table in ``operators/_master_ctes.sql``.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_PLACEHOLDER = "@master_ctes@"


@cache
def _index() -> dict[str, Path]:
    return {p.stem: p for p in _ROOT.rglob("*.sql") if not p.stem.startswith("_")}


def names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(_index())


def reference_sql(name: str) -> str:
    """The complete reference SQL text of query ``name``."""
    text = _index()[name].read_text()
    if _PLACEHOLDER in text:
        ctes = (_ROOT / "operators" / "_master_ctes.sql").read_text().strip()
        text = text.replace(_PLACEHOLDER, ctes)
    return text
