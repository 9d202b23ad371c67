"""Reconciliation of archive and cloud copies per batch and stage.

All inputs are detail tables with one row per batch copy, so every shuffle
here is keyed by batch over batch-level rows.  Several rules below can make a
batch look unarchived although a copy exists; they are kept on purpose because
the delivered figures depend on them, and each docstring says when it happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_UPLOAD_COUNTS = ("raw_count", "jpg_count")
_DEVELOPED_COUNTS = ("images", "metadata", "meta_masks")
_CUTOUT_COUNTS = ("jpg_count", "png_count", "json_count", "mask_count")


def _copies_per_batch() -> F.Column:
    return F.count(F.lit(1)).over(Window.partitionBy("batch"))


def dedupe_uploads(lts_uploads: DataFrame) -> DataFrame:
    """At most one archive upload row per batch.

    A single copy is kept.  Of several copies only the one on the mount where
    the batch was developed (``developed_lts_loc``) is kept, so a batch whose
    developed mount holds no upload copy, or that was never developed on the
    archive, loses every row and looks unarchived.
    """
    keep = (_copies_per_batch() == 1) | (F.col("path") == F.col("developed_lts_loc"))
    return lts_uploads.withColumn("_keep", keep).where(F.col("_keep")).drop("_keep")


def upload_backfill(deduped: DataFrame, cloud_uploads: DataFrame) -> DataFrame:
    """Replace an empty-looking archive upload row by the cloud's numbers.

    When ``raw_count`` or ``totalSizeGiB`` is 0 and the cloud holds the batch,
    path becomes 'azure' and the counts and size come from the cloud;
    ``developed_lts_loc`` and ``IsPreprocessed`` stay.  A JPG-only archive copy
    is thus overwritten and looks unarchived.
    """
    az = cloud_uploads.select(
        "batch",
        F.lit(True).alias("_az"),
        F.col("raw_count").alias("_raw"),
        F.col("jpg_count").alias("_jpg"),
        F.col("totalSizeGiB").alias("_size"),
    )
    joined = deduped.join(az, "batch", "left")
    fill = F.coalesce(F.col("_az"), F.lit(False)) & (
        (F.col("raw_count") == 0) | (F.col("totalSizeGiB") == 0)
    )
    return joined.select(
        F.when(fill, F.lit("azure")).otherwise(F.col("path")).alias("path"),
        "batch",
        F.when(fill, F.col("_raw")).otherwise(F.col("raw_count")).alias("raw_count"),
        F.when(fill, F.col("_jpg")).otherwise(F.col("jpg_count")).alias("jpg_count"),
        "developed_lts_loc",
        F.when(fill, F.col("_size")).otherwise(F.col("totalSizeGiB")).alias("totalSizeGiB"),
        "IsPreprocessed",
    )


def _suffixed(df: DataFrame, suffix: str, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        "batch", *[F.col(c).alias(c if c in keep else f"{c}{suffix}") for c in df.columns if c != "batch"]
    )


def _empty_archive_side(counts: tuple[str, ...]) -> F.Column:
    cond = F.col("path_lts").isNotNull()
    for c in counts:
        cond = cond & (F.col(f"{c}_lts") == 0)
    return cond


def joined_uploads(lts_uploads: DataFrame, cloud_uploads: DataFrame) -> DataFrame:
    """Full outer join on batch of backfilled archive rows and cloud rows,
    archive columns suffixed ``_lts`` (``developed_lts_loc`` kept) and cloud
    columns ``_az``; nothing removed yet."""
    lts = upload_backfill(dedupe_uploads(lts_uploads), cloud_uploads)
    return _suffixed(lts, "_lts", keep=("developed_lts_loc",)).join(_suffixed(cloud_uploads, "_az"), "batch", "full")


def _kept(joined: DataFrame, counts: tuple[str, ...]) -> DataFrame:
    """Rows of a joined stage whose archive side is absent or not all zero.

    The removal condition is null-safe: a cloud-only row (archive side null)
    always stays.
    """
    return joined.where(~F.coalesce(_empty_archive_side(counts), F.lit(False)))


def without_empty_uploads(joined: DataFrame) -> DataFrame:
    return _kept(joined, _UPLOAD_COUNTS)


def without_empty_developed(joined: DataFrame) -> DataFrame:
    return _kept(joined, _DEVELOPED_COUNTS)


def without_empty_cutouts(joined: DataFrame) -> DataFrame:
    return _kept(joined, _CUTOUT_COUNTS)


def reconcile_uploads(lts_uploads: DataFrame, cloud_uploads: DataFrame) -> DataFrame:
    """Reconciled uploads: one row per batch, without empty archive batches."""
    return without_empty_uploads(joined_uploads(lts_uploads, cloud_uploads))


def dedupe_developed(lts_developed: DataFrame, locations: DataFrame) -> DataFrame:
    """At most one archive developed row per batch, chosen by content.

    One copy is kept.  Of exactly two, the one with more images + metadata +
    masks, ties to the mount searched first.  A batch held three or more times
    keeps none and looks undeveloped on the archive.
    """
    ranks = locations.select(F.col("location").alias("path"), "location_rank")
    score = F.col("images") + F.col("metadata") + F.col("meta_masks")
    order = Window.partitionBy("batch").orderBy(score.desc(), F.col("location_rank").asc_nulls_last(), F.col("path"))
    ranked = (
        lts_developed.join(ranks, "path", "left")
        .withColumn("_n", _copies_per_batch())
        .withColumn("_pick", F.row_number().over(order))
    )
    return ranked.where((F.col("_n") == 1) | ((F.col("_n") == 2) & (F.col("_pick") == 1))).select(
        *lts_developed.columns
    )


def developed_duplicates(lts_developed: DataFrame) -> DataFrame:
    """Audit: every archive developed row whose batch has more than one copy."""
    return lts_developed.withColumn("_n", _copies_per_batch()).where(F.col("_n") > 1).drop("_n")


def joined_developed(lts_developed: DataFrame, cloud_developed: DataFrame, locations: DataFrame) -> DataFrame:
    """Full outer join on batch of the kept archive row and the cloud row."""
    lts = _suffixed(dedupe_developed(lts_developed, locations), "_lts")
    return lts.join(_suffixed(cloud_developed, "_az"), "batch", "full")


def reconcile_developed(lts_developed: DataFrame, cloud_developed: DataFrame, locations: DataFrame) -> DataFrame:
    """Reconciled developed rows without empty archive batches.  An empty
    archive folder removes the batch even when the cloud copy is full."""
    return without_empty_developed(joined_developed(lts_developed, cloud_developed, locations))


def exclude_duplicate_cutouts(lts_cutouts: DataFrame, cloud_cutouts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove cutout batches held on two or more archive mounts from both
    stores, so such a batch has no cutout row at all."""
    dup = lts_cutouts.groupBy("batch").count().where(F.col("count") > 1).select("batch")
    return lts_cutouts.join(dup, "batch", "left_anti"), cloud_cutouts.join(dup, "batch", "left_anti")


def joined_cutouts(lts_cutouts: DataFrame, cloud_cutouts: DataFrame) -> DataFrame:
    lts, az = exclude_duplicate_cutouts(lts_cutouts, cloud_cutouts)
    return _suffixed(lts, "_lts").join(_suffixed(az, "_az"), "batch", "full")


def reconcile_cutouts(lts_cutouts: DataFrame, cloud_cutouts: DataFrame) -> DataFrame:
    """Reconciled cutouts without duplicated and empty archive batches."""
    return without_empty_cutouts(joined_cutouts(lts_cutouts, cloud_cutouts))


def drop_empty_batches(uploads_joined: DataFrame, developed_joined: DataFrame, cutouts_joined: DataFrame) -> DataFrame:
    """(stage, batch) of every reconciled row removed because its archive side
    is present with all counts 0, whatever the cloud holds."""
    return (
        uploads_joined.where(F.coalesce(_empty_archive_side(_UPLOAD_COUNTS), F.lit(False))).select(F.lit("uploads").alias("stage"), "batch")
        .unionByName(
            developed_joined.where(F.coalesce(_empty_archive_side(_DEVELOPED_COUNTS), F.lit(False))).select(
                F.lit("developed").alias("stage"), "batch"
            )
        )
        .unionByName(
            cutouts_joined.where(F.coalesce(_empty_archive_side(_CUTOUT_COUNTS), F.lit(False))).select(F.lit("cutouts").alias("stage"), "batch")
        )
    )


RECONCILED_UPLOAD_COLUMNS = (
    "batch", "path_lts", "raw_count_lts", "jpg_count_lts", "developed_lts_loc", "totalSizeGiB_lts",
    "IsPreprocessed_lts", "path_az", "raw_count_az", "jpg_count_az", "totalSizeGiB_az", "IsPreprocessed_az",
)
RECONCILED_DEVELOPED_COLUMNS = (
    "batch", "path_lts", "images_lts", "metadata_lts", "meta_masks_lts", "UnProcessed_lts", "path_az",
    "images_az", "metadata_az", "meta_masks_az", "UnProcessed_az",
)
RECONCILED_CUTOUT_COLUMNS = (
    "batch", "path_lts", "jpg_count_lts", "png_count_lts", "json_count_lts", "mask_count_lts", "path_az",
    "jpg_count_az", "png_count_az", "json_count_az", "mask_count_az",
)
