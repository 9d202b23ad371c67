"""How the status of each cloud batch changed from listing to listing."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchledger.functions.paths import segments
from batchledger.operators.changes import accepted_lines
from batchledger.operators.cloud import cloud_batch_key, in_developed_folder, site_allowlist
from batchledger.rules import Rules
from batchledger.session import materialize


def listed_folders(lines: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(run_date, stage, path, size_bytes, counts, processed) of every top-level
    name in dated listings.  ``counts`` is false for a developed batch none of
    whose files lies in a developed folder."""
    top = F.regexp_extract("path", r"^/*([^/]+)", 1)
    outputs = F.array(*map(F.lit, rules.processed_folders))
    counts = (F.col("stage") != "developed") | in_developed_folder(rules)
    files = accepted_lines(lines, rules, "run_date").select(
        "run_date", "stage", top.alias("top"), "size_bytes", counts.alias("counts"),
        F.arrays_overlap(segments("path"), outputs).alias("output"),
    )
    return files.groupBy("run_date", "stage", F.col("top").alias("path")).agg(
        F.sum("size_bytes").alias("size_bytes"), F.bool_or("counts").alias("counts"),
        F.bool_or(F.col("counts") & F.col("output")).alias("processed"),
    )


def listing_calendar(runs: DataFrame, worked: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(stage, run, run_date, next_date, listed_on) of every run: its number,
    the date of the next one, and the latest run up to it whose listing of the
    stage worked, null without one."""
    stages = F.array(*[F.lit(s) for s in sorted({stage for _, stage in rules.containers})])
    by_date = Window.partitionBy("stage").orderBy("run_date")
    return (
        runs.select("run_date", F.explode(stages).alias("stage"))
        .join(worked.withColumn("worked_on", F.col("run_date")), ["run_date", "stage"], "left")
        .select(
            "stage", F.row_number().over(by_date).alias("run"), "run_date", F.lead("run_date").over(by_date).alias("next_date"),
            F.last("worked_on", ignorenulls=True).over(by_date).alias("listed_on"),
        )
    )


def batch_history(
    listing: DataFrame, history: DataFrame, sites: DataFrame, as_of: _dt.date, rules: Rules = Rules()
) -> DataFrame:
    """(batch, status, valid_from, valid_to): one row for each longest stretch
    of runs in which a batch kept its status.

    The status is 'processed' or 'unprocessed' for a developed batch and
    'unpreprocessed' for one only uploaded.  ``valid_to`` is the first run after
    the stretch, null if it lasts to ``as_of``.  Where the listing of a
    container failed, its last one that worked stands in, so a failure does not
    look like batches that vanish.  File rows are reduced to one row per batch
    and run before anything else.
    """
    earlier = history.where(F.col("run_date") < F.lit(as_of))
    today = listing.select(F.lit(as_of).alias("run_date"), "container", "line")
    lines = earlier.select("run_date", "container", "line").unionByName(today)
    folders = materialize(listed_folders(lines, rules), "listed_folders")

    this_run = listing.sparkSession.createDataFrame([(as_of,)], "run_date date")
    runs = earlier.select("run_date").union(this_run).distinct()
    calendar = listing_calendar(runs, folders.select("run_date", "stage").distinct(), rules)

    batches = site_allowlist(cloud_batch_key(folders.where("counts")), sites).select(
        "stage", F.col("run_date").alias("listed_on"), "batch", "processed"
    )
    developed = F.col("stage") == "developed"
    status = (
        F.when(F.bool_or(developed & F.col("processed")), "processed")
        .when(F.bool_or(developed), "unprocessed")
        .when(F.bool_or(F.col("stage") == "uploads"), "unpreprocessed")
    )
    # Within a stretch, run numbers and row numbers rise together.
    in_order = Window.partitionBy("batch", "status").orderBy("run")
    return (
        calendar.join(batches, ["stage", "listed_on"])
        .groupBy("batch", "run", "run_date", "next_date").agg(status.alias("status"))
        .where(F.col("status").isNotNull())
        .withColumn("stretch", F.col("run") - F.row_number().over(in_order))
        .groupBy("batch", "status", "stretch")
        .agg(F.min("run_date").alias("valid_from"), F.max_by("next_date", "run").alias("valid_to"))
        .drop("stretch")
    )
