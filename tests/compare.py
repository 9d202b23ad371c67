"""Row comparison of a Spark result with a DuckDB result: as multisets,
exact for every type but doubles, which agree to a relative 1e-9."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb

INPUT_TABLES = (
    "object_listing", "archive_entries", "sidecar_files", "archive_locations", "rig_versions", "sites", "listing_history",
    "archive_checks",
)


def normalize(value):
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return value.normalize() if value == value.to_integral_value() else value.normalize()
    if isinstance(value, _dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return value
    return value


def _sort_key(row):
    def key(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6g}")
        if isinstance(v, tuple):
            return (2, tuple(key(x) for x in v))
        return (3, str(v))
    return tuple(key(v) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def diff(got: list[tuple], want: list[tuple]) -> str | None:
    """None when the two row lists agree, else a short description."""
    got = sorted((normalize(r) for r in got), key=_sort_key)
    want = sorted((normalize(r) for r in want), key=_sort_key)
    if len(got) != len(want):
        return f"{len(got)} rows, expected {len(want)}; first extra/missing: " + _first_mismatch(got, want)
    for g, w in zip(got, want):
        if not _same(g, w):
            return f"row {g} differs from expected {w}"
    return None


def _first_mismatch(got, want) -> str:
    gs, ws = {repr(r) for r in got}, {repr(r) for r in want}
    only_got = sorted(gs - ws)[:3]
    only_want = sorted(ws - gs)[:3]
    return f"only in result {only_got}; only expected {only_want}"


def duckdb_rows(tables: str, statement: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(tables, name)}.parquet')")
    rel = con.execute(statement)
    columns = [d[0] for d in rel.description]
    return columns, rel.fetchall()
