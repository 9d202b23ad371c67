"""Files whose copies differ in size, on the archive mounts or in the cloud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.functions.paths import first_part
from batchledger.rules import Rules
from batchledger.sources.archive import lts_batch_folders
from batchledger.sources.listing import listing_clean, parse_lines

#: Archive rows for one task of the work by file.
TASK_ROWS = 200_000


def file_tasks(entries: DataFrame, checks: DataFrame) -> int:
    """Number of tasks for work by file.  It grows with the rows, so that the
    memory of one task does not."""
    return max(entries.sparkSession.sparkContext.defaultParallelism, (entries.count() + checks.count()) // TASK_ROWS)


def copy_sizes(entries: DataFrame, checks: DataFrame, tasks: int | None = None) -> DataFrame:
    """(stage, location, rel_path, size_bytes) of every archived file: its
    latest readable check, else the largest size of the walk, else null.

    All copies of a file lie in one of ``tasks`` partitions by (stage, rel_path).
    """
    walked = entries.where(~F.col("is_dir")).select(
        "stage", "location", "rel_path", F.lit(True).alias("walked"), "size_bytes", F.lit(None).cast("timestamp").alias("checked_at")
    )
    checked = checks.where(F.col("size_bytes").isNotNull()).select(
        "stage", "location", "rel_path", F.lit(False).alias("walked"), "size_bytes", "checked_at"
    )
    latest = F.max(F.when(~F.col("walked"), F.struct("checked_at", "size_bytes")))
    return (
        walked.unionByName(checked)
        .repartition(tasks or file_tasks(entries, checks), "stage", "rel_path")
        .groupBy("stage", "location", "rel_path")
        .agg(
            F.bool_or("walked").alias("walked"),
            F.coalesce(latest["size_bytes"], F.max(F.when(F.col("walked"), F.col("size_bytes")))).alias("size_bytes"),
        )
        .where("walked")
        .drop("walked")
    )


def listed_sizes(listing: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(stage, rel_path, listed, slack) of every cloud file, in hundredths of a
    byte: the printed size and half a unit of its last printed digit."""
    printed = r"([0-9]+)(?:\.([0-9]+))? (\S+)\s*$"
    units = F.create_map(*[F.lit(x) for pair in rules.size_units for x in pair])
    factor = F.try_element_at(units, F.regexp_extract("line", printed, 3)).cast("decimal(15,0)")
    digits = F.length(F.regexp_extract("line", printed, 2))
    half_unit = F.rpad(F.lit("0."), digits + 2, "0")
    slack = factor * 100 * F.concat(half_unit, F.lit("5")).cast("decimal(20,18)")
    good = parse_lines(listing_clean(listing, rules), rules).where(F.col("reason").isNull())
    return good.select("stage", F.col("path").alias("rel_path"), F.col("size_cb").alias("listed"), slack.alias("slack"))


def archive_size_drift(
    entries: DataFrame, checks: DataFrame, locations: DataFrame, listing: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """Archived files that differ in size from another copy.

    One row per differing copy in a batch folder: stage, location, batch,
    rel_path, size_bytes and ``differs_from``, the mounts in search order whose
    copies have another size, then ``azure`` if no listed size agrees within
    its printed precision.  Unknown sizes and absent copies are no difference.
    """
    tasks = file_tasks(entries, checks)
    # The mounts are few.
    ranks = F.broadcast(locations.groupBy("location").agg(F.min("location_rank").alias("rank")))
    copies = (
        copy_sizes(entries, checks, tasks)
        .where(F.col("size_bytes").isNotNull() & F.col("rel_path").contains("/"))
        .join(ranks, "location")
    )
    agrees = F.abs(F.col("size_bytes") * 100 - F.col("listed")) <= F.col("slack")
    compared = (
        copies.join(listed_sizes(listing, rules).repartition(tasks, "stage", "rel_path"), ["stage", "rel_path"], "left")
        .groupBy("stage", "rel_path", "rank", "location", "size_bytes")
        .agg((~F.bool_or(agrees)).alias("off_cloud"))
    )
    # A file has at most one copy on each mount.
    copy = F.struct("rank", "location", "size_bytes", "off_cloud")
    differing = (
        compared.groupBy("stage", "rel_path")
        .agg(F.collect_list(copy).alias("copies"))
        .where(F.exists("copies", lambda c: c["off_cloud"] | (c["size_bytes"] != F.get("copies", F.lit(0))["size_bytes"])))
    )
    # Batch folders are looked up for differing files alone.  Copies outside
    # them take no part, so the rest is compared again below.
    folders = lts_batch_folders(entries, rules).select("location", "stage", "batch")
    files = (
        differing.select("stage", "rel_path", first_part("rel_path").alias("batch"), F.inline("copies"))
        .join(folders, ["location", "stage", "batch"], "left_semi")
        .groupBy("stage", "rel_path", "batch")
        .agg(F.array_sort(F.collect_list(copy)).alias("copies"))
    )

    def others(own: Column) -> Column:
        return F.transform(F.filter("copies", lambda c: c["size_bytes"] != own), lambda c: c["location"])

    cloud = F.when(F.col("copy.off_cloud"), F.array(F.lit("azure"))).otherwise(F.array().cast("array<string>"))
    return (
        files.select("stage", "rel_path", "batch", "copies", F.explode("copies").alias("copy"))
        .select(
            "stage", "copy.location", "batch", "rel_path", "copy.size_bytes",
            F.concat(others(F.col("copy.size_bytes")), cloud).alias("differs_from"),
        )
        .where(F.size("differs_from") > 0)
    )
