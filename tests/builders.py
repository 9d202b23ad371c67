"""Small hand-built inputs for the golden tests."""

from __future__ import annotations

import csv
import datetime as _dt
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from batchledger.sources.tables import ARCHIVE_ENTRIES, ARCHIVE_LOCATIONS, OBJECT_LISTING, RIG_VERSIONS, SIDECAR_FILES, SITES

CONTAINERS = {"uploads": "field-uploads", "developed": "field-developed-images", "cutouts": "field-cutouts"}
LOCATIONS = [("lts_a", 0, "/mnt/a"), ("lts_b", 1, "/mnt/b"), ("lts_c", 2, "/mnt/c")]
VERSIONS_CSV = """state,version,version_rank,start_date,end_date
MD,v2.0,0,2022-02-11,2024-04-27
MD,v3.0,1,2024-06-03,
NC,v2.0,0,2022-02-11,2024-02-20
NC,v3.0,1,2024-07-22,2024-11-09
NC,v3.1,2,2024-12-16,
TX,v2.0,0,2022-02-11,2024-09-28
"""


def _value(text: str, dtype: T.DataType):
    if text == "":
        return None
    if isinstance(dtype, T.BooleanType):
        return text == "true"
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return int(text)
    if isinstance(dtype, T.DoubleType):
        return float(text)
    if isinstance(dtype, T.DateType):
        return _dt.date.fromisoformat(text)
    return text


def from_csv(spark: SparkSession, text: str, schema: T.StructType, fill: dict | None = None) -> DataFrame:
    """Rows of a CSV text with a header, typed by ``schema``; columns absent
    from the text take the value in ``fill`` (default null)."""
    fill = fill or {}
    rows = []
    for rec in csv.DictReader(io.StringIO(text.strip())):
        rows.append(tuple(
            _value(rec[f.name], f.dataType) if f.name in rec else fill.get(f.name) for f in schema.fields
        ))
    return spark.createDataFrame(rows, schema)


def listing(spark: SparkSession, lines: list[tuple[str, str]]) -> DataFrame:
    """object_listing rows for (stage, line) pairs."""
    stamp = _dt.datetime(2025, 6, 29)
    return spark.createDataFrame(
        [(i, CONTAINERS[stage], stamp, line) for i, (stage, line) in enumerate(lines)], OBJECT_LISTING
    )


def entries(spark: SparkSession, files: list[tuple[str, str, str, int | None]], dirs_only=()) -> DataFrame:
    """archive_entries for (location, stage, rel_path, size) files plus every
    parent directory, and extra (location, stage, rel_path) directories."""
    rows, dirs = [], set(dirs_only)
    for location, stage, rel, size in files:
        rows.append((location, stage, rel, False, size))
        parts = rel.split("/")
        for i in range(1, len(parts)):
            dirs.add((location, stage, "/".join(parts[:i])))
    rows += [(loc, stage, rel, True, 4096) for loc, stage, rel in sorted(dirs)]
    stamp = _dt.datetime(2025, 6, 1)
    return spark.createDataFrame(
        [(f"/mnt/{loc}/{stage}/{rel}", loc, stage, rel, d, size, stamp) for loc, stage, rel, d, size in rows],
        ARCHIVE_ENTRIES,
    )


def sidecars(spark: SparkSession, rows: list[tuple[str, str, str, str | None]]) -> DataFrame:
    return spark.createDataFrame(
        [(f"/mnt/{loc}/{stage}/{rel}", loc, stage, rel, c, None if c is None else len(c.encode())) for loc, stage, rel, c in rows],
        SIDECAR_FILES,
    )


def locations(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LOCATIONS, ARCHIVE_LOCATIONS)


def versions(spark: SparkSession) -> DataFrame:
    return from_csv(spark, VERSIONS_CSV, RIG_VERSIONS)


def sites(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [("MD", "md", True), ("NC", "nc", True), ("TX", "tx", True), ("GA", "ga", False)], SITES
    )
