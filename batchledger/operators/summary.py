"""Figures over the status and reconciled tables: backlog, archive gaps,
image totals, storage per stage and processed batches per state.

Each is a single aggregation with map-side combining; results have a fixed
small number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.functions.dates import batch_date_text, batch_state


def processed_by_state(status: DataFrame) -> DataFrame:
    """(state, not_processed, processed_count) over batches whose processed
    state is known; states with no such batch are absent."""
    known = status.where(F.col("processed").isNotNull())
    return known.groupBy("state").agg(
        F.count_if(~F.col("processed")).alias("not_processed"),
        F.count_if(F.col("processed")).alias("processed_count"),
    )


def _size(column: str) -> Column:
    """Archive value, or the cloud value where the archive value is null."""
    return F.coalesce(F.col(f"{column}_lts"), F.col(f"{column}_az"))


def storage_totals(uploads: DataFrame, developed: DataFrame, cutouts: DataFrame) -> DataFrame:
    """(stage, size_tib) for uploads, developed and cutouts.

    Each reconciled batch counts once: every size column takes the archive
    size, or the cloud size when the archive has none (not when it is 0).
    """
    def total(df: DataFrame, stage: str, columns: tuple[str, ...]) -> DataFrame:
        row_size = sum((F.coalesce(_size(c), F.lit(0.0)) for c in columns[1:]), F.coalesce(_size(columns[0]), F.lit(0.0)))
        any_size = F.lit(False)
        for c in columns:
            any_size = any_size | _size(c).isNotNull()
        return df.agg(F.sum(F.when(any_size, row_size)).alias("_gib")).select(
            F.lit(stage).alias("stage"), (F.coalesce(F.col("_gib"), F.lit(0.0)) / 1024.0).alias("size_tib")
        )

    return (
        total(uploads, "uploads", ("totalSizeGiB",))
        .unionByName(total(developed, "developed", ("ImagesFolderSizeGiB", "MetadataFolderSizeGiB", "MetaMasksFolderSizeGiB")))
        .unionByName(total(cutouts, "cutouts", ("jpg_size_gib", "png_size_gib", "json_size_gib", "mask_size_gib")))
    )


def archive_gap_counts(status: DataFrame) -> DataFrame:
    """(stage, batches) in the cloud but not on the archive; nulls count as neither."""
    def gap(az: str, lts: str) -> Column:
        return F.count_if(F.col(az) & ~F.col(lts))

    row = status.agg(
        gap("upload_azure", "upload_lts").alias("uploads"),
        gap("developed_azure", "developed_lts").alias("developed"),
        gap("cutouts_azure", "cutouts_lts").alias("cutouts"),
    )
    return row.unpivot([], ["uploads", "developed", "cutouts"], "stage", "batches")


def backlog_counts(status: DataFrame) -> DataFrame:
    """Counts of batches not preprocessed or not processed, and of batches
    whose state is unknown (null)."""
    return status.agg(
        F.count_if(~F.col("preprocessed")).alias("not_preprocessed"),
        F.count_if(F.col("preprocessed").isNull()).alias("preprocessed_unknown"),
        F.count_if(~F.col("processed")).alias("not_processed"),
        F.count_if(F.col("processed").isNull()).alias("processed_unknown"),
    )


def image_totals(status: DataFrame) -> DataFrame:
    """Sums of raw images uploaded and developed images; nulls skipped."""
    return status.agg(
        F.coalesce(F.sum("upload_raws"), F.lit(0)).cast("bigint").alias("uploaded"),
        F.coalesce(F.sum("developed_jpgs"), F.lit(0)).cast("bigint").alias("developed"),
    )


def capture_calendar(status: DataFrame) -> DataFrame:
    """Batches per state and capture month, and how far they have come.

    The month is that of the batch name, padded or not, without a calendar
    check.  ``archived`` batches are on the archive in some stage and lack no
    stage there that the cloud has.  Null flags count as false.
    """
    def either(stage: str) -> Column:
        return F.coalesce(F.col(f"{stage}_lts"), F.lit(False)) | F.coalesce(F.col(f"{stage}_azure"), F.lit(False))

    stages = ("upload", "developed", "cutouts")
    on_archive = F.greatest(*[F.coalesce(F.col(f"{s}_lts"), F.lit(False)) for s in stages])
    gap = F.greatest(*[F.coalesce(F.col(f"{s}_azure") & ~F.col(f"{s}_lts"), F.lit(False)) for s in stages])
    date = F.split(batch_date_text("batch"), "-")
    month = F.concat_ws("-", F.get(date, 0), F.lpad(F.get(date, 1), 2, "0"))
    return status.groupBy(batch_state("batch").alias("state"), month.alias("month")).agg(
        F.count("*").alias("batches"),
        F.count_if(either("upload")).alias("uploaded"),
        F.count_if(either("developed")).alias("developed"),
        F.count_if("processed").alias("processed"),
        F.count_if(on_archive & ~gap).alias("archived"),
    )
