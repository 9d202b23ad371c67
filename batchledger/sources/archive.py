"""Archive mount walk: unique entries, batch folders and invalid folders.

A rescan may repeat an entry, and a repeat may differ in which of size and
time could be read, so entries are made unique by (location, stage, rel_path)
before anything is counted.  The shuffle for that is keyed by the full path,
so a batch holding a large share of all files still spreads over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.functions.dates import batch_date_text, batch_state
from batchledger.rules import Rules


def unique_entries(entries: DataFrame, locations: DataFrame | None = None) -> DataFrame:
    """(location, stage, rel_path, is_dir, size_bytes), one row per entry.

    Only mounts listed in ``locations`` are kept when it is given.  Of repeated
    rows the readable size wins.
    """
    rows = entries
    if locations is not None:
        # The mounts are few, so a shuffle by mount would put all files in as few tasks.
        rows = rows.join(F.broadcast(locations.select("location")), "location", "left_semi")
    return rows.groupBy("location", "stage", "rel_path").agg(
        F.bool_or("is_dir").alias("is_dir"),
        F.max("size_bytes").alias("size_bytes"),
    )


def _top_level_dirs(entries: DataFrame) -> DataFrame:
    """Distinct (location, stage, rel_path) of directories directly below a
    stage root.  The directory filter is pushed to the scan and only the few
    top-level rows are shuffled."""
    return (
        entries.where(F.col("is_dir") & ~F.col("rel_path").contains("/") & (F.col("rel_path") != ""))
        .select("location", "stage", "rel_path")
        .distinct()
    )


def is_batch_name(name: str = "rel_path", rules: Rules = Rules()) -> F.Column:
    """True when a top-level folder name obeys the strict batch naming rule."""
    return F.col(name).rlike(rules.archive_batch_pattern)


def lts_batch_folders(entries: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(location, stage, batch, state, date) of every valid batch folder.

    A batch folder is a top-level directory matching the strict rule: two
    upper-case letters, '_', and a YYYY-MM-DD date.  Neither the calendar nor
    the state is checked.  Works on raw or unique entries.
    """
    return _top_level_dirs(entries).where(is_batch_name("rel_path", rules)).select(
        "location",
        "stage",
        F.col("rel_path").alias("batch"),
        batch_state("rel_path").alias("state"),
        batch_date_text("rel_path").alias("date"),
    )


def lts_invalid_dirs(entries: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(location, stage, name) of top-level directories that are not valid
    batch folders.  They are warnings: the jobs report them and go on."""
    return _top_level_dirs(entries).where(~is_batch_name("rel_path", rules)).select(
        "location", "stage", F.col("rel_path").alias("name")
    )
