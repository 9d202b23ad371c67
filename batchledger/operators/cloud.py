"""Cloud store inventory: batch keys, filters, per-batch details and lifecycle.

Parsed listing rows are keyed by batch, filtered by the site list and, for the
developed stage, by the developed folders.  One conditional aggregate per
(stage, batch) then yields the upload, developed and cutout details together;
it is computed with partial (map-side) aggregation, so a batch holding a large
share of all files costs one partial row per task before the shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.functions.dates import batch_state, lenient_date
from batchledger.functions.paths import extension, file_name, segments
from batchledger.functions.units import gib, gib_from_hundredths, gib_or_zero
from batchledger.rules import Rules
from batchledger.sources.listing import clean_lines, listing_stage_lines, parse_lines, parsed_files

LIFECYCLES = ("unpreprocessed", "preprocessed", "unprocessed", "processed")


def _folder_array(folders: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(f) for f in folders])


def cloud_batch_key(parsed: DataFrame) -> DataFrame:
    """(stage, path, batch, state, size_bytes) of files whose first path segment
    is ``<STATE>_<real date>``.

    The date may be padded or not and the name keeps its spelling, so
    ``NC_2024-5-7`` and ``NC_2024-05-07`` are different batches.  Impossible
    dates, dashed names and names with more parts are dropped.  Every test is
    a cheap string function; the calendar check runs only on names of the
    right shape.
    """
    batch = F.regexp_extract(F.col("path"), r"^/*([^/]+)", 1)
    underscores = F.length(batch) - F.length(F.replace(batch, F.lit("_"), F.lit("")))
    extra = [c for c in parsed.columns if c not in ("stage", "path", "size_bytes")]
    keyed = parsed.select("stage", "path", batch.alias("batch"), "size_bytes", *extra)
    valid = (underscores == 1) & lenient_date(F.substring_index(F.col("batch"), "_", -1)).isNotNull()
    return keyed.where(valid).select(
        "stage", "path", "batch", batch_state("batch").alias("state"), "size_bytes", *extra
    )


def site_allowlist(keyed: DataFrame, sites: DataFrame) -> DataFrame:
    """Rows whose state is, case-sensitively, a state on the site list."""
    listed = sites.where(F.col("on_site_list")).select("state")
    extra = [c for c in keyed.columns if c not in ("stage", "path", "batch", "state", "size_bytes")]
    return keyed.join(listed, "state", "left_semi").select("stage", "path", "batch", "state", "size_bytes", *extra)


def in_developed_folder(rules: Rules = Rules()) -> Column:
    """True when a path segment is exactly one of the developed folders."""
    return F.arrays_overlap(segments("path"), _folder_array(rules.developed_folders))


def developed_folder_filter(allowed: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Developed files lying in a recognised developed folder.  A batch none of
    whose files is kept has no developed row anywhere downstream."""
    return allowed.where((F.col("stage") == "developed") & in_developed_folder(rules)).select(
        "path", "batch", "state", "size_bytes"
    )


def unexpected_developed_files(developed: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(folder, extension, files, batches, size_gib) of the developed files that
    ``rules.file_extensions`` does not expect where they lie.

    The rule is that of the first folder below the batch or, without one, that
    of the first two; folders are compared in lower case, extensions as they
    are.  A file without a rule is unexpected.
    """
    below = F.transform(F.slice(segments("path"), 2, 2), F.lower)
    inside = F.size(segments("path")) - 2
    f1 = F.when(inside >= 1, F.get(below, F.lit(0))).otherwise("")
    f2 = F.when(inside >= 2, F.get(below, F.lit(1))).otherwise("")
    known = F.create_map(*[x for folder, kinds in rules.file_extensions for x in (F.lit(folder), F.array(*map(F.lit, kinds)))])
    rule = F.coalesce(F.try_element_at(known, f1), F.try_element_at(known, F.concat_ws("/", f1, f2)))
    kind = extension(file_name("path"))
    return (
        developed.where(~F.coalesce(F.array_contains(rule, kind), F.lit(False)))
        .groupBy("batch", "path").agg(F.max("size_bytes").alias("size_bytes"))
        .groupBy(f1.alias("folder"), kind.alias("extension"), "batch")
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("size_bytes"))
        .groupBy("folder", "extension")
        .agg(F.sum("files").alias("files"), F.count("*").alias("batches"), gib(F.sum("size_bytes")).alias("size_gib"))
    )


def cloud_files(listing: DataFrame, sites: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every cloud file that reaches the per-batch details: site-listed rows of
    uploads and cutouts, and developed rows inside a developed folder."""
    allowed = site_allowlist(cloud_batch_key(parsed_files(listing, rules)), sites)
    return allowed.where((F.col("stage") != "developed") | in_developed_folder(rules))


def cloud_file_kinds(files: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per cloud file: stage, batch, bytes and one flag per kind it counts as.

    Every flag is derived once per file here, so the aggregate above only
    sums plain columns.
    """
    lp = F.lower(F.col("path"))
    segs = segments("path")
    ext = extension(file_name("path"))
    n = F.size(segs)
    f1 = F.when(n >= 3, F.lower(F.get(segs, 1)))
    f2 = F.when(n >= 4, F.lower(F.get(segs, 2)))
    kind = (
        F.when(lp.endswith(".jpg"), "jpg")
        .when(lp.endswith(".json"), "json")
        .when(lp.endswith("_mask.png"), "mask")
        .when(lp.endswith(".png"), "png")
    )

    def flag(cond: Column) -> Column:
        return F.coalesce(cond, F.lit(False))

    shaped = files.select(
        "stage", "batch", F.col("size_cb").alias("size"), lp.alias("lp"), segs.alias("segs"),
        ext.alias("ext"), f1.alias("f1"), f2.alias("f2"), kind.alias("kind"),
    )
    return shaped.select(
        "stage", "batch", "size",
        F.arrays_overlap(F.col("segs"), _folder_array(rules.processed_folders)).alias("processed"),
        F.col("lp").endswith(".arw").alias("is_arw"),
        F.col("lp").endswith(".raw").alias("is_raw"),
        F.col("lp").endswith(".jpg").alias("is_jpg_any"),
        flag((F.col("f1") == "images") & (F.col("ext") == ".jpg")).alias("is_image"),
        flag((F.col("f1") == "metadata") & (F.col("ext") == ".json")).alias("is_meta"),
        flag((F.col("f1") == "meta_masks") & (F.col("f2") == "semantic_masks") & (F.col("ext") == ".png")).alias(
            "is_mask"
        ),
        "kind",
    )


def cloud_batch_stats(files: DataFrame, rules: Rules = Rules(), key: Column | None = None) -> DataFrame:
    """One row per (stage, batch) with every count and byte sum the three
    cloud detail tables need.  With ``key``, files are grouped by that
    expression and ``batch`` is the group's own value."""
    size = F.col("size")

    def count(c: str) -> Column:
        return F.count_if(F.col(c))

    def total(cond: Column) -> Column:
        return F.sum(F.when(cond, size))

    def of_kind(k: str) -> Column:
        return F.col("kind") == k

    group = ("stage", "batch") if key is None else ("stage", key)
    carried = [] if key is None else [F.any_value("batch").alias("batch")]
    return cloud_file_kinds(files, rules).groupBy(*group).agg(
        *carried,
        F.count(F.lit(1)).alias("file_count"),
        F.sum(size).alias("size_cb"),
        F.bool_or("processed").alias("processed"),
        count("is_arw").alias("n_arw"),
        count("is_raw").alias("n_raw"),
        count("is_jpg_any").alias("n_jpg_any"),
        count("is_image").alias("images"),
        count("is_meta").alias("metadata"),
        count("is_mask").alias("meta_masks"),
        total(F.col("is_image")).alias("images_cb"),
        total(F.col("is_meta")).alias("metadata_cb"),
        total(F.col("is_mask")).alias("masks_cb"),
        F.count_if(of_kind("jpg")).alias("c_jpg"),
        F.count_if(of_kind("png")).alias("c_png"),
        F.count_if(of_kind("json")).alias("c_json"),
        F.count_if(of_kind("mask")).alias("c_mask"),
        total(of_kind("jpg")).alias("jpg_cb"),
        total(of_kind("png")).alias("png_cb"),
        total(of_kind("json")).alias("json_cb"),
        total(of_kind("mask")).alias("mask_cb"),
    )


def cloud_batch_stats_from_parsed(parsed: DataFrame, sites: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The statistics of :func:`cloud_batch_stats`, computed from parsed lines
    (stage, path, size_cb) with the batch name checked once per batch.

    Files are grouped by their first path segment; the name rule and the site
    list are then applied to the per-batch rows.  The group's name is passed on
    as an aggregate value, so these tests stay above the aggregation and run
    once per batch instead of once per file.  The developed-folder rule decides
    which files count, so it stays per file.
    """
    candidate = F.regexp_extract(F.col("path"), r"^/*([^/]+)", 1)
    files = parsed.select("stage", "path", "size_cb", candidate.alias("batch")).where(
        (F.col("stage") != "developed") | in_developed_folder(rules)
    )
    grouped = cloud_batch_stats(files, rules, key=F.col("batch").alias("_batch"))
    name = F.col("batch")
    underscores = F.length(name) - F.length(F.replace(name, F.lit("_"), F.lit("")))
    valid = grouped.where((underscores == 1) & lenient_date(F.substring_index(name, "_", -1)).isNotNull())
    listed = sites.where(F.col("on_site_list")).select("state")
    return valid.withColumn("state", batch_state("batch")).join(listed, "state", "left_semi").drop("_batch", "state")


def cloud_processed_flag(stats: DataFrame) -> DataFrame:
    """(stage, batch, processed): any path of the group has a segment that is
    exactly a processing-output folder, marker objects included."""
    return stats.select("stage", "batch", "processed")


def upload_batches(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("stage") == "uploads").select("batch")


def developed_batches(stats: DataFrame) -> DataFrame:
    return stats.where(F.col("stage") == "developed").select("batch")


def preprocessed_batches(stats: DataFrame) -> DataFrame:
    """Upload batches that also have a developed batch in the cloud."""
    return upload_batches(stats).join(developed_batches(stats), "batch", "left_semi")


def unpreprocessed_batches(stats: DataFrame) -> DataFrame:
    """Upload batches without a developed batch in the cloud."""
    return upload_batches(stats).join(developed_batches(stats), "batch", "left_anti")


def cloud_upload_details(stats: DataFrame) -> DataFrame:
    """Per cloud upload batch: raw and JPG counts, total size, developed flag.

    ``raw_count`` is the number of ``.arw`` files if there is any, else the
    number of ``.raw`` files; never their sum.  Extensions match in any case at
    any depth.  The size covers every file of the batch.
    """
    dev = developed_batches(stats).withColumn("_dev", F.lit(True))
    up = stats.where(F.col("stage") == "uploads")
    return up.join(dev, "batch", "left").select(
        F.lit("azure").alias("path"),
        "batch",
        F.when(F.col("n_arw") > 0, F.col("n_arw")).otherwise(F.col("n_raw")).alias("raw_count"),
        F.col("n_jpg_any").alias("jpg_count"),
        gib_from_hundredths(F.col("size_cb")).alias("totalSizeGiB"),
        F.coalesce(F.col("_dev"), F.lit(False)).alias("IsPreprocessed"),
    )


def cloud_developed_details(stats: DataFrame) -> DataFrame:
    """Per cloud developed batch: counts and sizes of images (``images/*.jpg``),
    metadata (``metadata/*.json``) and masks (``meta_masks/semantic_masks/*.png``)
    at any depth below those folders, and whether it is unprocessed.

    Folders compare in lower case, extensions exactly.  UnProcessed is true
    when no path has a processing-output folder.
    """
    return stats.where(F.col("stage") == "developed").select(
        F.lit("azure").alias("path"),
        "batch",
        "images",
        "metadata",
        "meta_masks",
        gib_from_hundredths(F.col("images_cb")).alias("ImagesFolderSizeGiB"),
        gib_from_hundredths(F.col("metadata_cb")).alias("MetadataFolderSizeGiB"),
        gib_from_hundredths(F.col("masks_cb")).alias("MetaMasksFolderSizeGiB"),
        (~F.col("processed")).alias("UnProcessed"),
    )


def cloud_cutout_details(stats: DataFrame) -> DataFrame:
    """Per cloud cutout batch: counts and sizes of each crop kind.

    Every file is the first kind whose ending it has, in lower case: ``.jpg``,
    ``.json``, ``_mask.png``, ``.png``.  Other files count nowhere but still
    create the batch row.
    """
    return stats.where(F.col("stage") == "cutouts").select(
        F.lit("azure").alias("path"),
        "batch",
        F.col("c_jpg").alias("jpg_count"),
        F.col("c_png").alias("png_count"),
        F.col("c_json").alias("json_count"),
        F.col("c_mask").alias("mask_count"),
        gib_from_hundredths(F.col("jpg_cb")).alias("jpg_size_gib"),
        gib_from_hundredths(F.col("png_cb")).alias("png_size_gib"),
        gib_from_hundredths(F.col("json_cb")).alias("json_size_gib"),
        gib_from_hundredths(F.col("mask_cb")).alias("mask_size_gib"),
    )


def cloud_stage_totals(files: DataFrame) -> DataFrame:
    """(stage, batch, file_count, size_gib) of every cloud batch.

    Listing lines that differ only in spacing name the same file, which counts
    once in both figures.  The distinct step is keyed by the full path, so a
    large batch still spreads over all tasks.
    """
    distinct_files = files.select("stage", "batch", "path", "size_cb").distinct()
    return distinct_files.groupBy("stage", "batch").agg(
        F.count_distinct("path").alias("file_count"), gib_from_hundredths(F.sum("size_cb")).alias("size_gib")
    )


def stale_listing_batches(
    listing: DataFrame, history: DataFrame, sites: DataFrame, as_of: _dt.date, max_age_days: int = 7, rules: Rules = Rules()
) -> DataFrame:
    """(stage, batch, last_listed_on, age_days) of cloud batches whose newest
    line, in the current listing or an earlier one, is more than
    ``max_age_days`` days older than ``as_of``."""
    columns = ["container", "listed_at", "line"]
    lines = listing_stage_lines(listing.select(columns).unionByName(history.select(columns)), rules, "listed_at")
    good = parse_lines(clean_lines(lines, "listed_at"), rules, "listed_at").where(F.col("reason").isNull())
    newest = site_allowlist(cloud_batch_key(good), sites).groupBy("stage", "batch").agg(F.max("listed_at").alias("newest"))
    # Days since 1970 in UTC: the date as written, whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("newest") / F.lit(86_400_000_000)).cast("int"))
    return newest.select(
        "stage", "batch", day.alias("last_listed_on"), F.date_diff(F.lit(as_of), day).alias("age_days")
    ).where(F.col("age_days") > max_age_days)


def manifest_entry() -> Column:
    """(name, size_gib) of a cloud file; the name is its path below the batch."""
    name = F.regexp_extract(F.col("path"), r"(?s)^/*[^/]+/(.*)$", 1)
    return F.struct(name.alias("name"), gib(F.col("size_bytes")).alias("size_gib"))


def manifest_totals(files: DataFrame, rules: Rules = Rules(), *lists: Column) -> DataFrame:
    """Per (stage, batch): file count, total size and processed flag, after the
    columns that the aggregates in ``lists`` add."""
    return files.groupBy("stage", "batch").agg(
        *lists,
        F.count(F.lit(1)).alias("file_count"),
        gib_or_zero(F.sum("size_bytes")).alias("total_size_gib"),
        F.bool_or(F.arrays_overlap(segments("path"), _folder_array(rules.processed_folders))).alias(
            "has_processed_folders"
        ),
    )


def batch_manifest(files: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Per (stage, batch): the file list, file count, total size and processed flag.

    ``files`` holds (name, size_gib) structs ordered by name then size.  One
    row holds a batch's whole list, which a task must have in memory; to export
    batches of any size, use
    :func:`batchledger.sources.snapshots.write_manifests`, which writes the same
    lists without gathering them.
    """
    listed = F.array_sort(F.collect_list(manifest_entry())).alias("files")
    return manifest_totals(files, rules, listed).select(
        "stage", "batch", batch_state("batch").alias("state"), "files", "file_count", "total_size_gib",
        "has_processed_folders",
    )


def lifecycle_classes(stats: DataFrame) -> DataFrame:
    """(lifecycle, batch): upload batches are 'unpreprocessed' or
    'preprocessed'; developed batches 'processed' or 'unprocessed'.  A batch
    uploaded and developed has two rows."""
    dev = stats.where(F.col("stage") == "developed")
    return (
        unpreprocessed_batches(stats).select(F.lit("unpreprocessed").alias("lifecycle"), "batch")
        .unionByName(preprocessed_batches(stats).select(F.lit("preprocessed").alias("lifecycle"), "batch"))
        .unionByName(
            dev.select(
                F.when(F.col("processed"), "processed").otherwise("unprocessed").alias("lifecycle"), "batch"
            )
        )
    )


def lifecycle_dimension(spark) -> DataFrame:
    """The four lifecycle classes with their report positions."""
    return spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(LIFECYCLES)], "position int, lifecycle string"
    )


def lifecycle_totals(stats: DataFrame) -> DataFrame:
    """Per lifecycle class: batch count and upload size in TiB.

    The size is always that of the batch's uploads; a developed-only batch
    adds 0.  Empty classes appear with zeros.
    """
    classes = lifecycle_classes(stats)
    upload_size = stats.where(F.col("stage") == "uploads").select("batch", F.col("size_cb").alias("_cb"))
    per_class = classes.join(upload_size, "batch", "left").groupBy("lifecycle").agg(
        F.count("batch").alias("batch_count"), F.sum("_cb").alias("_cb")
    )
    dim = F.broadcast(lifecycle_dimension(stats.sparkSession))
    return dim.join(per_class, "lifecycle", "left").select(
        "position",
        "lifecycle",
        F.coalesce(F.col("batch_count"), F.lit(0)).cast("bigint").alias("batch_count"),
        (gib_from_hundredths(F.col("_cb")) / 1024.0).alias("size_tib"),
    )
