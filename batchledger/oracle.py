"""DuckDB SQL that states what the queries return, for testing them.

Every ``<name>.sql`` file in this package computes the relation ``name`` from
the input tables (registered as views under their table names) and may build
on other such relations, named in a first line ``-- uses: a, b``.  Files whose
name starts with ``_`` hold shared steps only.  :func:`sql` inlines the
relations a statement uses as common table expressions, so each returned
statement runs on its own.
"""

from __future__ import annotations

import functools
import pathlib
import re

_ROOT = pathlib.Path(__file__).parent
_USES = re.compile(r"^--\s*uses:\s*(.*)$")


@functools.cache
def _files() -> dict[str, pathlib.Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def _parts(name: str) -> tuple[list[str], str]:
    text = _files()[name].read_text()
    first = text.splitlines()[0] if text else ""
    match = _USES.match(first)
    uses = [u.strip() for u in match.group(1).split(",") if u.strip()] if match else []
    return uses, text.strip().rstrip(";")


def _ordered(name: str, seen: dict[str, None]) -> None:
    for dep in _parts(name)[0]:
        if dep not in seen:
            _ordered(dep, seen)
    seen.setdefault(name, None)


def sql(name: str) -> str:
    """Self-contained DuckDB statement for the relation ``name``."""
    order: dict[str, None] = {}
    _ordered(name, order)
    deps = [d for d in order if d != name]
    body = _parts(name)[1]
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_parts(d)[1]}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n) AS result"


def names() -> list[str]:
    """Relations that are query results (not shared steps)."""
    return [n for n in _files() if not n.startswith("_")]


def all_sql() -> dict[str, str]:
    return {n: sql(n) for n in names()}
