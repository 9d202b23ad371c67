"""Report tables: (position, line) rows that the text writer stores per date."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from batchledger.functions.units import plain_number


def lifecycle_report(totals: DataFrame) -> DataFrame:
    """One line per lifecycle class, in class order, with count and TiB."""
    line = F.format_string(
        "Found %d %s batches with total size of %s TiB", F.col("batch_count"), F.col("lifecycle"),
        plain_number(F.col("size_tib")),
    )
    return totals.select(F.col("position").cast("int").alias("position"), "lifecycle", line.alias("line"))


def summary_report(storage: DataFrame, as_of: _dt.date) -> DataFrame:
    """Dated storage summary: a title, then each stage with its TiB to two decimals."""
    spark = storage.sparkSession
    order = F.broadcast(
        spark.createDataFrame([(1, "uploads"), (2, "developed"), (3, "cutouts")], "position int, stage string")
    )
    rounded = F.round(F.col("size_tib"), 2)
    stages = order.join(storage, "stage", "left").select(
        "position",
        F.initcap("stage").alias("stage"),
        F.coalesce(rounded, F.lit(0.0)).alias("size_tib"),
    ).withColumn("line", F.format_string("%s: %.2f TiB", F.col("stage"), F.col("size_tib")))
    title = spark.createDataFrame(
        [(0, None, None, f"Storage summary for {as_of.isoformat()}")],
        "position int, stage string, size_tib double, line string",
    )
    return title.unionByName(stages)


# Figures of the action list in report order, with the sentence that states each.
ACTION_FIGURES = (
    (1, "not_preprocessed", "Batches not yet preprocessed: %d"),
    (2, "preprocessed_unknown", "Batches with unknown preprocessing state: %d"),
    (3, "not_processed", "Batches not yet processed: %d"),
    (4, "processed_unknown", "Batches with unknown processing state: %d"),
    (5, "uploads_gap", "Upload batches in the cloud but not on the archive: %d"),
    (6, "developed_gap", "Developed batches in the cloud but not on the archive: %d"),
    (7, "cutouts_gap", "Cutout batches in the cloud but not on the archive: %d"),
    (8, "uploaded_images", "Raw images uploaded: %d"),
    (9, "developed_images", "Developed images: %d"),
)


def actionable_report(backlog: DataFrame, gaps: DataFrame, totals: DataFrame, as_of: _dt.date) -> DataFrame:
    """Dated action list: backlog, archive gaps and image totals, one figure per line."""
    spark = backlog.sparkSession
    figures = (
        backlog.unpivot([], backlog.columns, "figure", "value")
        .unionByName(gaps.select(F.concat(F.col("stage"), F.lit("_gap")).alias("figure"), F.col("batches").alias("value")))
        .unionByName(
            totals.select(F.col("uploaded").alias("uploaded_images"), F.col("developed").alias("developed_images"))
            .unpivot([], ["uploaded_images", "developed_images"], "figure", "value")
        )
    )
    layout = F.broadcast(spark.createDataFrame(list(ACTION_FIGURES), "position int, figure string, template string"))
    body = layout.join(figures, "figure", "left").select(
        "position", "figure", F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"),
        F.expr("format_string(template, coalesce(value, 0L))").alias("line"),
    )
    title = spark.createDataFrame(
        [(0, None, None, f"Inventory actions for {as_of.isoformat()}")],
        "position int, figure string, value bigint, line string",
    )
    return title.unionByName(body)
