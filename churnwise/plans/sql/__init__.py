"""Reference SQL (DuckDB dialect) that states what several queries return.

Each ``<name>.sql`` file computes one query from the raw tables registered as
views ``contract``, ``internet``, ``personal`` and ``phone``. Files may refer
to the relations ``consolidated`` and ``customer_view``; ``load`` prepends
their definitions. Tests compare the Spark queries with these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_BASES = ("consolidated", "customer_view", "feature_table")


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text().strip().rstrip(";")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "consolidated")


def load(name: str) -> str:
    """The full statement for ``name``, with the base relations it uses defined first."""
    body = _read(name)
    ctes = []
    needed = [b for b in _BASES if re.search(rf"\b{b}\b", body) and b != name]
    # customer_view is built on consolidated, feature_table on customer_view.
    if "feature_table" in needed and "customer_view" not in needed:
        needed.insert(0, "customer_view")
    if "customer_view" in needed and "consolidated" not in needed:
        needed.insert(0, "consolidated")
    for b in _BASES:
        if b in needed:
            ctes.append(f"{b} AS ({_read(b)})")
    if not ctes:
        return body
    if body.lstrip().upper().startswith("WITH "):
        rest = body.lstrip()[5:]
        return "WITH " + ", ".join(ctes) + ", " + rest
    return "WITH " + ", ".join(ctes) + " " + body
