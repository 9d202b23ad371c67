"""Archive copies that another mount makes superfluous."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.functions.paths import first_part
from batchledger.functions.units import gib_or_zero
from batchledger.operators.drift import copy_sizes
from batchledger.rules import Rules
from batchledger.session import materialize
from batchledger.sources.archive import lts_batch_folders


def shared_files(entries: DataFrame, checks: DataFrame, folders: DataFrame) -> DataFrame:
    """(stage, batch, location, keeper, files, bytes): how many files of a batch
    copy the copy on the mount ``keeper`` holds too, at the same known size.
    With ``keeper`` the copy's own mount, the row counts all its files."""
    files = (
        copy_sizes(entries, checks)
        .where(F.col("rel_path").contains("/"))
        .withColumn("batch", first_part("rel_path"))
        .join(folders, ["stage", "batch", "location"], "left_semi")
    )
    # A file has at most one copy on each mount.
    copies = files.groupBy("stage", "batch", "rel_path").agg(F.collect_list(F.struct("location", "size_bytes")).alias("copies"))
    holders = F.filter("copies", lambda c: (c["location"] == F.col("copy.location")) | (c["size_bytes"] == F.col("copy.size_bytes")))
    return (
        copies.select("*", F.explode("copies").alias("copy"))
        .select("stage", "batch", "copy.*", F.explode(F.transform(holders, lambda c: c["location"])).alias("keeper"))
        .groupBy("stage", "batch", "location", "keeper")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("bytes"))
    )


def removable_copies(
    entries: DataFrame, checks: DataFrame, locations: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """(stage, location, batch, kept_on, files, size_gib) of the batch copies
    that can be deleted, all at once, without losing a file.

    A copy can go if another mount's copy of the batch holds all its files, each
    at the same known size.  Of copies that hold the same, the one on the first
    mount in search order stays.  ``kept_on`` is the first mount whose copy
    holds everything and stays itself.  A copy without files can go if there is
    any other.
    """
    ranks = locations.groupBy("location").agg(F.min("location_rank").alias("rank"))
    folders = lts_batch_folders(entries, rules).select("stage", "batch", "location").join(ranks, "location")
    shared = materialize(shared_files(entries, checks, folders), "shared_files")

    # From here on there is one row for each pair of mounts that hold a batch.
    copy, pair = ["stage", "batch", "location"], ["stage", "batch", "location", "keeper"]
    whole = shared.where(F.col("location") == F.col("keeper")).drop("keeper")
    copies = folders.join(whole, copy, "left").fillna(0, ["files"])
    others = folders.withColumnsRenamed({"location": "keeper", "rank": "keeper_rank"})
    covered = (
        copies.join(others, ["stage", "batch"])
        .where(F.col("location") != F.col("keeper"))
        .join(shared.select(*pair, F.col("files").alias("held")), pair, "left")
        .where(F.coalesce("held", F.lit(0)) == F.col("files"))
    )
    covered = materialize(covered, "covered_copies")
    back = covered.select("stage", "batch", F.col("keeper").alias("location"), F.col("location").alias("keeper"), F.lit(True).alias("equal"))
    first = F.col("equal").isNull() | (F.col("keeper_rank") < F.col("rank"))
    gone = covered.join(back, pair, "left").where(first).select(*copy).distinct()
    return (
        covered.join(gone, copy, "left_semi")
        .join(gone.withColumnRenamed("location", "keeper"), ["stage", "batch", "keeper"], "left_anti")
        .groupBy("stage", "location", "batch", "files", "bytes")
        .agg(F.min(F.struct("keeper_rank", "keeper"))["keeper"].alias("kept_on"))
        .select("stage", "location", "batch", "kept_on", "files", gib_or_zero(F.col("bytes")).alias("size_gib"))
    )
