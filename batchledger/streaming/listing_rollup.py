"""Cloud detail rollup maintained from the listing read as a stream.

Listing files arrive in any order, lines may be hours or days late and may be
repeated.  The stream cleans and parses each line exactly as the batch job
does, drops repeated cleaned lines with streaming de-duplication (a repeat may
arrive at any time, so its state holds a 16-byte hash of every distinct line
seen, however long the line), and keeps a streaming aggregate per (stage, batch).  The aggregate is small (one
row per batch and stage) and is published whole at every trigger as a new
version folder, so the sink is idempotent: a trigger replayed after a stop
publishes the same rows again, readers take the newest committed version, and
the checkpoint makes the query resume without counting a line twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from batchledger.functions.units import gib_from_hundredths
from batchledger.operators import cloud
from batchledger.rules import Rules
from batchledger.sources.listing import clean_lines, listing_stage_lines, parse_lines
from batchledger.sources.snapshots import latest_version, new_version
from batchledger.sources.tables import OBJECT_LISTING


def rollup_rows(stats: DataFrame) -> DataFrame:
    """(stage, batch, file_count, size_gib) of cloud batch statistics.

    file_count counts the files of any counted kind (raw and JPG uploads;
    images, metadata and masks; the four crop kinds); size_gib is the upload
    batch's total, or the sum of the kind sizes for developed and cutouts.
    """
    stage = F.col("stage")
    raw = F.when(F.col("n_arw") > 0, F.col("n_arw")).otherwise(F.col("n_raw"))

    def zero(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0))

    count = (
        F.when(stage == "uploads", raw + F.col("n_jpg_any"))
        .when(stage == "developed", F.col("images") + F.col("metadata") + F.col("meta_masks"))
        .otherwise(F.col("c_jpg") + F.col("c_png") + F.col("c_json") + F.col("c_mask"))
    )
    size = (
        F.when(stage == "uploads", zero("size_cb"))
        .when(stage == "developed", zero("images_cb") + zero("metadata_cb") + zero("masks_cb"))
        .otherwise(zero("jpg_cb") + zero("png_cb") + zero("json_cb") + zero("mask_cb"))
    )
    return stats.select(
        "stage", "batch", count.cast("bigint").alias("file_count"), gib_from_hundredths(size).alias("size_gib")
    )


def listing_rollup(listing: DataFrame, sites: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per-(stage, batch) statistics of a listing, batch or streaming alike."""
    name = F.unhex(F.md5(F.concat_ws("\n", "stage", "line").cast("binary")))
    cleaned = clean_lines(listing_stage_lines(listing, rules)).withColumn("name", name).dropDuplicates(["name"])
    good = parse_lines(cleaned, rules).where(F.col("reason").isNull()).select("stage", "path", "size_bytes", "size_cb")
    allowed = cloud.site_allowlist(cloud.cloud_batch_key(good), sites)
    files = allowed.where((F.col("stage") != "developed") | cloud.in_developed_folder(rules))
    return cloud.cloud_batch_stats(files, rules)


def start_listing_rollup(
    spark: SparkSession,
    source: str,
    sites: DataFrame,
    checkpoint: str,
    output: str,
    rules: Rules = Rules(),
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the streaming rollup over the listing files landing in the folder
    ``source`` (parquet with the ``object_listing`` columns).

    The current rollup is rewritten at ``output`` (parquet) after every
    trigger.  ``checkpoint`` holds the stream's offsets and state; restarting
    with the same checkpoint resumes after the last committed trigger, so no
    file is counted twice.  The de-duplication state holds one hash per distinct
    cleaned line; on a cluster it belongs in the RocksDB state store
    (``spark.sql.streaming.stateStore.providerClass``), which keeps it on local
    disk and in the checkpoint instead of the executor heap.
    """
    reader = spark.readStream.schema(OBJECT_LISTING)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stats = listing_rollup(reader.parquet(source), sites, rules)

    def publish(batch: DataFrame, _epoch: int) -> None:
        rollup_rows(batch).write.parquet(new_version(output))

    writer = stats.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_rollup(spark: SparkSession, output: str) -> DataFrame:
    """The rollup as last published: the newest committed version."""
    latest = latest_version(spark, output)
    if latest is None:
        raise FileNotFoundError(f"no rollup published under {output}")
    return spark.read.parquet(latest)
