"""Reference SQL (DuckDB dialect) stating what each catalogue query returns.

The files in ``sql/`` restate the query definitions independently of the
Spark code, over the input tables registered as views under their names
(``dex_stage``, ``generation_seed``). Every query is prefixed with the
shared definitions of ``accepted_entities.sql``. Two shorthands keep the
exact rounding readable:

- ``MEAN2(x)``: exact mean of non-NULL x rounded half away from zero to two
  places, as decimal(12,2), computed in integers (x >= 0 in the model).
- ``SHARE2(part, whole)``: 100 * part / whole rounded the same way, as
  decimal(5,2).
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"
SHARED = "accepted_entities"

# Queries whose result equals another query's.
SAME_AS = {
    "stream_load_audit": "load_audit",
    "stream_duplicate_groups": "duplicate_groups",
    "stream_first_seen": "first_occurrence_rows",
    "stream_category_power": "power_by_category",
}


def _args(text: str, start: int) -> tuple[list[str], int]:
    """Split the parenthesised argument list opening at ``start``."""
    depth, parts, current = 0, [], []
    i = start
    while i < len(text):
        ch = text[i]
        if ch == "(":
            depth += 1
            if depth > 1:
                current.append(ch)
        elif ch == ")":
            depth -= 1
            if depth == 0:
                parts.append("".join(current).strip())
                return parts, i + 1
            current.append(ch)
        elif ch == "," and depth == 1:
            parts.append("".join(current).strip())
            current = []
        else:
            current.append(ch)
        i += 1
    raise ValueError("unbalanced parentheses")


def _expand(text: str) -> str:
    forms = {
        "MEAN2": lambda x: (
            f"CAST(CAST((2 * sum(CAST(({x}) * 100 AS HUGEINT)) + count({x})) // NULLIF(2 * count({x}), 0)"
            f" AS DECIMAL(38,0)) * 0.01 AS DECIMAL(12,2))"
        ),
        "SHARE2": lambda a, b: (
            f"CAST(CAST((20000 * ({a}) + ({b})) // (2 * ({b})) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(5,2))"
        ),
    }
    pattern = re.compile(r"\b(MEAN2|SHARE2)\(")
    while True:
        m = pattern.search(text)
        if not m:
            return text
        args, end = _args(text, m.end() - 1)
        text = text[: m.start()] + forms[m.group(1)](*args) + text[end:]


def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)
    return sorted(names + list(SAME_AS))


def reference_sql(name: str) -> str:
    """Complete DuckDB query text for ``name``."""
    body = _read(SAME_AS.get(name, name)).strip().rstrip(";")
    shared = "\n".join(line for line in _read(SHARED).splitlines() if not line.startswith("--"))
    return _expand(f"WITH {shared}\n{body}")
