"""DuckDB statements that state what the card and registry queries return.

Each ``<query>.sql`` file beside the query code is written against the input
tables registered as views under their own names.  A line ``@name@`` inside a
statement is replaced by the fragment ``name.sql`` (used for the shared
tokenizer), so every statement stays readable on its own.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIRS = [Path(__file__).parent]
_INCLUDE = re.compile(r"@([a-z_]+)@")
FRAGMENTS = {"tokenized_cards", "tokenized_checks", "due_ads_base"}


def _read(name: str) -> str:
    for folder in SQL_DIRS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text(encoding="utf-8")
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The full statement for ``name`` with fragments expanded."""
    text = _read(name)
    for _ in range(5):
        expanded = _INCLUDE.sub(lambda m: _read(m.group(1)), text)
        if expanded == text:
            break
        text = expanded
    return text


def all_reference_sql() -> dict[str, str]:
    out = {}
    for folder in SQL_DIRS:
        for path in sorted(folder.glob("*.sql")):
            if path.stem not in FRAGMENTS:
                out[path.stem] = reference_sql(path.stem)
    return out
