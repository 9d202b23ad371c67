"""Which cloud batches the archive holds whole, file by file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.functions.units import gib_from_hundredths
from batchledger.operators.cloud import cloud_batch_key, site_allowlist
from batchledger.operators.drift import copy_sizes, listed_sizes
from batchledger.rules import Rules


def archive_verification(
    listing: DataFrame, sites: DataFrame, entries: DataFrame, checks: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """One row per (stage, batch) in the cloud: its files, how many have no
    archive copy (``missing``) or only copies of another or unknown size
    (``damaged``), and whether it is ``releasable``, having neither.

    One intact copy of a file is enough, on any mount, so the intact copies of
    a batch may be spread.  A size agrees within the precision of the listing.
    """
    listed = listed_sizes(listing, rules).select(
        "stage", F.col("rel_path").alias("path"), F.col("listed").alias("size_bytes"), "listed", "slack"
    )
    cloud = site_allowlist(cloud_batch_key(listed), sites)
    # At most one size for each mount.
    copies = copy_sizes(entries, checks).groupBy("stage", F.col("rel_path").alias("path")).agg(
        F.collect_set("size_bytes").alias("sizes")
    )
    intact = F.exists("sizes", lambda size: F.abs(size * 100 - F.col("listed")) <= F.col("slack"))
    judged = cloud.join(copies, ["stage", "path"], "left").select(
        "stage", "batch", "path", "listed", F.col("sizes").isNull().alias("absent"), F.coalesce(intact, F.lit(False)).alias("agrees")
    )
    files = judged.groupBy("stage", "batch", "path").agg(
        F.max("listed").alias("size"), F.bool_or("absent").alias("missing"), F.bool_or("agrees").alias("intact")
    )
    damaged = F.count_if(~F.col("missing") & ~F.col("intact"))
    return files.groupBy("stage", "batch").agg(
        F.count("*").alias("files"),
        F.count_if("missing").alias("missing"),
        damaged.alias("damaged"),
        gib_from_hundredths(F.sum("size")).alias("size_gib"),
        (F.count_if("intact") == F.count("*")).alias("releasable"),
    )
