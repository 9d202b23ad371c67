"""Dated outputs: CSV tables, JSON-lines manifests and report text.

Every output lies in ``<root>/<name>/snapshot_date=<YYYY-MM-DD>/``, so any
Spark reader finds one version for each date there.  A write goes to a hidden
folder first (``_staged``) and takes the date's place only when it is
complete; the version that it replaces moves to ``_replaced`` and is never
deleted.  A write stopped midway leaves the date as it was, and other dates
stay untouched.

The change of place is two renames.  A run stopped between them leaves the
date's folder absent and the new version complete: the readers here then take
it from ``_staged``, and the next write of that date sets it right.  On stores
that copy files to rename them, the change takes as long as the copy.  A DataFrame read
from a date must be used before that date is written again.
"""

from __future__ import annotations

import datetime as _dt
import os
import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from batchledger.schemas import MANIFEST, SNAPSHOT_TABLES


class SnapshotMissing(RuntimeError):
    """A table needed for a snapshot date was not written for that date."""


_VERSION_PREFIX = "run="


def snapshot_path(root: str, name: str, as_of: _dt.date) -> str:
    return os.path.join(root, name, f"snapshot_date={as_of.isoformat()}")


def new_version(folder: str) -> str:
    """A new version folder below ``folder``; names sort by creation time."""
    return os.path.join(folder, f"{_VERSION_PREFIX}{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}")


def latest_version(spark: SparkSession, folder: str) -> str | None:
    """The newest committed version folder below ``folder``, or None.

    Listing goes through the Hadoop file system of the session, so it works on
    any store Spark writes to.
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    committed = [
        status.getPath().getName()
        for status in fs.listStatus(path)
        if status.isDirectory()
        and status.getPath().getName().startswith(_VERSION_PREFIX)
        and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    return os.path.join(folder, max(committed)) if committed else None


def _hadoop_path(spark: SparkSession, path: str):
    """(file system, path) of the session for ``path``."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, to = _hadoop_path(spark, target)
    fs.mkdirs(to.getParent())
    # Renaming to a folder that exists would put the source inside it.
    if fs.exists(to) or not fs.rename(_hadoop_path(spark, source)[1], to):
        raise OSError(f"cannot move {source} to {target}")


def replace_snapshot(spark: SparkSession, root: str, name: str, as_of: _dt.date, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder, then put it in the place of the date.

    Returns the date's folder.  If ``write`` fails, the date keeps its rows.
    """
    version = f"{as_of.isoformat()}-{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"
    staged = os.path.join(root, name, "_staged", version)
    write(staged)
    folder = snapshot_path(root, name, as_of)
    fs, path = _hadoop_path(spark, folder)
    if fs.exists(path):
        _rename(spark, folder, os.path.join(root, name, "_replaced", version))
    _rename(spark, staged, folder)
    return folder


def find_snapshot(spark: SparkSession, root: str, name: str, as_of: _dt.date) -> str | None:
    """The folder that holds the output of a date, or None."""
    folder = snapshot_path(root, name, as_of)
    fs, path = _hadoop_path(spark, folder)
    if fs.exists(path):
        return folder
    fs, staged = _hadoop_path(spark, os.path.join(root, name, "_staged"))
    if not fs.exists(staged):
        return None
    complete = [
        status.getPath().getName()
        for status in fs.listStatus(staged)
        if status.getPath().getName().startswith(as_of.isoformat())
        and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
    ]
    return os.path.join(root, name, "_staged", max(complete)) if complete else None


def _latest(spark: SparkSession, root: str, name: str, as_of: _dt.date, what: str) -> str:
    path = find_snapshot(spark, root, name, as_of)
    if path is None:
        raise SnapshotMissing(f"{name} has no {what} for {as_of.isoformat()}")
    return path


# Text is written as it stands: edge spaces, quotes and line breaks included.
_CSV = {
    "header": True, "escape": '"', "multiLine": True,
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def write_table(df: DataFrame, root: str, name: str, as_of: _dt.date) -> str:
    """Write ``df`` as CSV with a header and no index under its snapshot date;
    it replaces an earlier write of the same name and date."""
    return replace_snapshot(df.sparkSession, root, name, as_of, lambda path: df.write.options(**_CSV).csv(path))


def read_table(spark: SparkSession, root: str, name: str, as_of: _dt.date, schema: T.StructType | None = None) -> DataFrame:
    """Read one dated table back with declared column types.

    Columns are taken by name, so an extra leading unnamed index column is
    ignored; empty fields are null.  Fails with :class:`SnapshotMissing` when
    the table has no snapshot for ``as_of``.
    """
    schema = schema or SNAPSHOT_TABLES[name]
    path = _latest(spark, root, name, as_of, "snapshot")
    try:
        raw = spark.read.options(**_CSV).option("inferSchema", False).csv(path)
    except AnalysisException as exc:
        raise SnapshotMissing(f"{name} has no readable snapshot for {as_of.isoformat()}") from exc
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise SnapshotMissing(f"{name} for {as_of.isoformat()} lacks columns {missing}")
    return raw.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def as_text_rows(df: DataFrame, name: str, as_of: _dt.date) -> DataFrame:
    """(name, snapshot_date, row): each row's columns as text, in column order."""
    return df.select(
        F.lit(name).alias("name"),
        F.lit(as_of).alias("snapshot_date"),
        F.array(*[F.col(f"`{c}`").cast("string") for c in df.columns]).alias("row"),
    )


def select_snapshot(spark: SparkSession, root: str, as_of: _dt.date, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """The named tables of one date; fails before returning if any is absent."""
    return {name: read_table(spark, root, name, as_of) for name in names}


def write_manifests(entries: DataFrame, root: str, as_of: _dt.date, name: str = "manifests") -> str:
    """Write one JSON line for each (lifecycle, batch), in one set of files for
    each lifecycle class.

    ``entries`` has one row for each file: ``lifecycle``, ``batch``, ``entry``
    (a struct of its name and size) and ``totals`` (a struct with the batch's
    other fields, the same on all its rows).  A line is written piece by piece,
    one file at a time in sorted order, so no task ever holds the list of a
    batch, however many files it has.  Readers do: a row of more than 2 GB,
    some twenty million files, cannot be read back as one.
    """
    order = Window.partitionBy("lifecycle", "batch").orderBy("entry")
    head = F.concat(F.regexp_replace(F.to_json("totals"), r"\}$", ""), F.lit(',"files":['))
    piece = F.concat(
        F.when(F.lag("batch").over(order).isNull(), head).otherwise(","),
        F.to_json("entry"),
        F.when(F.lead("batch").over(order).isNull(), "]}\n").otherwise(""),
    )
    # A space between pieces, which JSON ignores, is the shortest separator.
    lines = entries.select("lifecycle", piece.alias("value"))
    return replace_snapshot(
        entries.sparkSession, root, name, as_of, lambda path: lines.write.partitionBy("lifecycle").text(path, lineSep=" ")
    )


def read_manifests(spark: SparkSession, root: str, as_of: _dt.date, name: str = "manifests") -> DataFrame:
    """Read the manifests of one date back with the declared schema."""
    path = _latest(spark, root, name, as_of, "manifests")
    schema = T.StructType([*MANIFEST.fields, T.StructField("lifecycle", T.StringType())])
    df = spark.read.schema(schema).json(path)
    return df.select("lifecycle", "batch", "files", "has_processed_folders", "total_size_gib", "file_count")


def write_lines(lines: DataFrame, root: str, name: str, as_of: _dt.date) -> str:
    """Write (position, line) rows as one text file in position order, in the
    place of an earlier text of the same name and date.

    Report texts have a small, fixed number of lines (at most ten), so they
    are gathered into one ordered file.
    """
    text = lines.repartition(1).sortWithinPartitions("position").select("line")
    return replace_snapshot(lines.sparkSession, root, name, as_of, text.write.text)


def read_lines(spark: SparkSession, root: str, name: str, as_of: _dt.date, first_position: int = 0) -> DataFrame:
    """Read a report text back as (position, line) in file order.

    A report text is one small file, read as one partition, so the row ids
    Spark assigns while reading count the lines from 0 in file order.
    """
    path = _latest(spark, root, name, as_of, "text")
    text = spark.read.text(path).coalesce(1)
    position = (F.monotonically_increasing_id() + F.lit(first_position)).cast("int")
    return text.select(position.alias("position"), F.col("value").alias("line"))
