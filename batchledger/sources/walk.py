"""Walk of the archive mounts and reading of JSON sidecars, on the executors.

This produces the ``archive_entries`` and ``sidecar_files`` tables from
mounted folders.  The mounts must be visible to every executor.

The walk runs level by level.  The first levels list one folder per task
input row (stage roots, then batch folders, then their subfolders), and each
level's folder list is written once to the shared work folder, so the file
system is listed once and the next level is spread over all tasks.  Below
``split_depth`` a task walks its folder recursively.  A batch holding a large
share of all files is therefore split across its subfolders (camera folders,
``images``, ``metadata`` ...) rather than walked by one task.  A missing root
yields no rows; empty folders, hidden files and zero-size files are kept.

A folder that cannot be read has a second row that says why, in ``error``;
everything beside it is still walked.  Links to folders are followed down to
``split_depth`` and only listed below it, so a link cannot lead in a circle.
"""

from __future__ import annotations

import datetime as _dt
import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from batchledger.session import materialize
from batchledger.sources.tables import ARCHIVE_ENTRIES, SIDECAR_FILES

# Stage folder names below each mount.
STAGE_FOLDERS = (("uploads", "field-upload"), ("developed", "field-developed-images"), ("cutouts", "field-cutouts"))

_ENTRY_ARROW = pa.schema([
    ("path", pa.string()), ("location", pa.string()), ("stage", pa.string()), ("rel_path", pa.string()),
    ("is_dir", pa.bool_()), ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us", tz="UTC")),
    ("error", pa.string()),
])
_ENTRY_DDL = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in ARCHIVE_ENTRIES.fields), "error string"])
_SIDECAR_ARROW = pa.schema([
    ("path", pa.string()), ("location", pa.string()), ("stage", pa.string()), ("rel_path", pa.string()),
    ("content", pa.string()), ("content_bytes", pa.int64()),
])

# A task hands on its rows whenever it holds this many, or this much text.
_CHUNK_ROWS = 10_000
_CHUNK_BYTES = 16 << 20


def _in_chunks(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded size; a row's last value counts as its bytes
    when it is a number."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += row[-1] if isinstance(row[-1], int) else 0
        if len(held) >= _CHUNK_ROWS or size >= _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema=schema)
            held, size = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema=schema)


def folder_entries(base: str, recursive: bool) -> Iterator[tuple]:
    """(path, is_dir, size_bytes, modified_at, error) of what lies in a folder,
    and below it if ``recursive``.  A folder that is gone yields nothing."""
    waiting = [base]
    while waiting:
        folder = waiting.pop()
        try:
            with os.scandir(folder) as listing:
                children = list(listing)
        except (FileNotFoundError, NotADirectoryError):
            continue
        except OSError as problem:
            yield folder, True, None, None, problem.strerror
            continue
        for child in children:
            is_dir, size, modified = child.is_dir(follow_symlinks=False), None, None
            try:
                is_dir, found = child.is_dir(), child.stat()
                size = 4096 if is_dir else found.st_size
                modified = _dt.datetime.fromtimestamp(found.st_mtime, _dt.timezone.utc)
            except OSError:
                pass  # the size and time of this entry stay unknown
            yield child.path, is_dir, size, modified, None
            if recursive and is_dir and not child.is_symlink():
                waiting.append(child.path)


def _list_batches(recursive: bool):
    """mapInArrow function: list the folders named by (location, stage, root,
    rel) rows, one level or recursively, as archive entry rows."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for folder in batch.to_pylist():
                root = folder["root"]
                for path, *facts in folder_entries(os.path.join(root, folder["rel"]).rstrip(os.sep), recursive):
                    rel = os.path.relpath(path, root).replace(os.sep, "/")
                    yield path, folder["location"], folder["stage"], rel, *facts

    return lambda batches: _in_chunks(rows(batches), _ENTRY_ARROW)


def stage_roots(locations: DataFrame) -> DataFrame:
    """(location, stage, root) of every stage folder of every listed mount."""
    folders = F.array(*[F.struct(F.lit(s).alias("stage"), F.lit(f).alias("folder")) for s, f in STAGE_FOLDERS])
    return locations.select("location", "root", F.explode(folders).alias("s")).select(
        "location", F.col("s.stage").alias("stage"), F.concat_ws("/", "root", "s.folder").alias("root")
    )


def tree_scan(roots: DataFrame, split_depth: int = 2) -> DataFrame:
    """archive_entries rows for every file and folder below the given stage
    roots (location, stage, root), with a further column ``error``.

    Levels above ``split_depth`` are listed one folder per row; the folders at
    ``split_depth`` are walked recursively.  Each part is written once, so no
    reader of the result walks the mounts again.
    """
    frontier = roots.select("location", "stage", "root", F.lit("").alias("rel"))
    tasks = roots.sparkSession.sparkContext.defaultParallelism
    levels = []
    for depth in range(split_depth + 1):
        listing = _list_batches(recursive=depth == split_depth)
        listed = materialize(frontier.repartition(tasks).mapInArrow(listing, _ENTRY_DDL), f"walk_level_{depth}")
        levels.append(listed)
        frontier = listed.where(F.col("is_dir") & F.col("error").isNull()).join(roots, ["location", "stage"]).select(
            "location", "stage", "root", F.col("rel_path").alias("rel")
        )
    return functools.reduce(DataFrame.unionByName, levels)


class _Folder(InputPartition):
    """One folder of a mount to walk."""

    def __init__(self, stage: str, root: str, rel: str, recursive: bool):
        self.stage, self.root, self.rel, self.recursive = stage, root, rel, recursive


class MountedArchive(DataSource):
    """One archive mount as a table, with the rows of :func:`tree_scan`.

    After ``spark.dataSource.register(MountedArchive)``::

        spark.read.format("mounted_archive").option("location", "lts_a").load("/mnt/a")

    Each batch folder is a partition, walked by the task that reads it; the
    driver lists only the stage folders.  A query that reads the table twice
    walks the mount twice, and one very large batch is walked by one task;
    :func:`tree_scan` avoids both.
    """

    @classmethod
    def name(cls) -> str:
        return "mounted_archive"

    def schema(self) -> str:
        return _ENTRY_DDL

    def reader(self, schema) -> DataSourceReader:
        return _MountReader(self.options["path"], self.options.get("location", self.options["path"]))


class _MountReader(DataSourceReader):
    def __init__(self, mount: str, location: str):
        self.mount, self.location = mount, location

    def partitions(self) -> list[_Folder]:
        found = []
        for stage, folder in STAGE_FOLDERS:
            root = os.path.join(self.mount, folder)
            found.append(_Folder(stage, root, "", False))
            found += [
                _Folder(stage, root, os.path.basename(path), True)
                for path, is_dir, *_, error in folder_entries(root, False)
                if is_dir and error is None
            ]
        return found

    def read(self, folder: _Folder) -> Iterator[pa.RecordBatch]:
        one = {"location": self.location, "stage": folder.stage, "root": folder.root, "rel": folder.rel}
        return _list_batches(folder.recursive)(iter([pa.RecordBatch.from_pylist([one])]))


def _sidecar_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for file in batch.to_pylist():
            try:
                with open(file["path"], "rb") as fh:
                    raw = fh.read()
                content = raw.decode("utf-8"), len(raw)
            except (OSError, UnicodeDecodeError):
                content = None, None
            yield file["path"], file["location"], file["stage"], file["rel_path"], *content


def sidecar_scan(files: DataFrame) -> DataFrame:
    """sidecar_files rows for the given (path, location, stage, rel_path)
    files: their text, or null content when a file cannot be opened or is not
    UTF-8, so an unreadable file never fails the run."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SIDECAR_FILES.fields)
    return files.select("path", "location", "stage", "rel_path").mapInArrow(
        lambda batches: _in_chunks(_sidecar_rows(batches), _SIDECAR_ARROW), schema
    )
