"""Captured images that lack one of their files in every store."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.functions.paths import extension, file_name, first_part, segments, stem
from batchledger.operators.changes import accepted_lines
from batchledger.operators.cloud import cloud_batch_key, site_allowlist
from batchledger.rules import Rules
from batchledger.sources.archive import lts_batch_folders

IMAGE_FILES = ("raw", "developed", "metadata", "mask")


def image_file_kind() -> Column:
    """Which of an image's four files a (stage, path) is; null for any other.

    Raw files may lie in any upload folder and their extension in any case;
    the folders and extensions of the others are compared as they are.
    """
    parts, kind = segments("path"), extension(file_name("path"))

    def below(*folders: str) -> Column:
        return (F.slice(parts, 2, len(folders)) == F.array(*map(F.lit, folders))) & (F.size(parts) > len(folders) + 1)

    developed = F.col("stage") == "developed"
    return (
        F.when((F.col("stage") == "uploads") & F.lower(kind).isin(".arw", ".raw"), "raw")
        .when(developed & (kind == ".jpg") & below("images"), "developed")
        .when(developed & (kind == ".json") & below("metadata"), "metadata")
        .when(developed & (kind == ".png") & below("meta_masks", "semantic_masks"), "mask")
    )


def image_backlog(
    listing: DataFrame, sites: DataFrame, entries: DataFrame, locations: DataFrame, rules: Rules = Rules()
) -> DataFrame:
    """One row per (batch, image) that has some of its four files but not all.

    An image is a file stem within a batch.  Its files count wherever they lie,
    so a mask in the cloud completes an image on a mount.  ``raw_on`` names the
    mounts that hold a raw file, in search order, then ``azure``; ``developed``,
    ``metadata`` and ``mask`` say whether any store holds one.
    """
    kind = image_file_kind().alias("kind")
    # The cloud sorts after every mount.
    cloud = site_allowlist(cloud_batch_key(accepted_lines(listing, rules)), sites).select(
        "batch", "path", kind,
        F.struct(F.lit(True).alias("cloud"), F.lit(0).alias("rank"), F.lit("azure").alias("location")).alias("store"),
    )
    ranks = locations.groupBy("location").agg(F.min("location_rank").alias("rank"))
    folders = lts_batch_folders(entries, rules).select("location", "stage", "batch").join(ranks, "location")
    archived = (
        entries.where(~F.col("is_dir"))
        .select("location", "stage", F.col("rel_path").alias("path"), first_part("rel_path").alias("batch"))
        .select("*", kind)
        .where(F.col("kind").isNotNull())
        .join(folders, ["location", "stage", "batch"])
        .select("batch", "path", "kind", F.struct(F.lit(False).alias("cloud"), "rank", "location").alias("store"))
    )
    files = cloud.where(F.col("kind").isNotNull()).unionByName(archived)
    raw = F.array_sort(F.collect_set(F.when(F.col("kind") == "raw", F.col("store"))))
    images = files.groupBy("batch", stem(file_name("path")).alias("image")).agg(
        F.transform(raw, lambda s: s["location"]).alias("raw_on"),
        *[F.bool_or(F.col("kind") == k).alias(k) for k in IMAGE_FILES[1:]],
    )
    return images.where(~((F.size("raw_on") > 0) & F.col("developed") & F.col("metadata") & F.col("mask")))
