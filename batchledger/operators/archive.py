"""Archive inventory: per-copy details of every batch folder on every mount.

Unique entries are first reduced to one row per folder (the folder's own
directory entry and the files directly in it), then to one row per batch copy.
Both steps are aggregations with map-side combining, so a batch or folder
holding a large share of the files never lands whole in one task; only
folder- and batch-level rows are shuffled after the first step.  Every
per-copy table (details, folder sizes, developed location, invalid folders)
is derived from that one folder-level table, so the entries are scanned and
de-duplicated once per run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from batchledger.functions.paths import base_name, below, first_part, parent, stem
from batchledger.functions.sidecar import format_type as sidecar_format
from batchledger.functions.units import gib_or_zero
from batchledger.rules import Rules
from batchledger.functions.dates import batch_date_text, batch_state
from batchledger.sources.archive import is_batch_name, lts_batch_folders


def _ends(name: Column, *suffixes: str) -> Column:
    cond = F.lit(False)
    for s in suffixes:
        cond = cond | name.endswith(s)
    return cond


def folder_stats(unique: DataFrame) -> DataFrame:
    """One row per (location, stage, folder): whether the folder is a directory
    entry, and counts and bytes of the files directly in it by kind.

    A directory is keyed by its own path, a file by its parent folder.  A file
    directly below the stage root is keyed by its own name, so every top-level
    entry, file or directory, has a row of its own.
    """
    is_file = ~F.col("is_dir")
    name = base_name("rel_path")
    size = F.coalesce(F.col("size_bytes"), F.lit(0))
    top = ~F.col("rel_path").contains("/")
    folder = F.when(F.col("is_dir") | top, F.col("rel_path")).otherwise(parent("rel_path"))

    def n(cond: Column) -> Column:
        return F.count_if(is_file & cond)

    def b(cond: Column) -> Column:
        return F.sum(F.when(is_file & cond, size).otherwise(0))

    png = name.endswith(".png")
    return unique.withColumn("folder", folder).groupBy("location", "stage", "folder").agg(
        F.bool_or("is_dir").alias("dir_exists"),
        F.bool_or(F.col("is_dir") | top).alias("is_entry"),
        n(F.lit(True)).alias("n_files"),
        b(F.lit(True)).alias("b_files"),
        n(name.endswith(".jpg")).alias("n_jpg"),
        n(name.endswith(".json")).alias("n_json"),
        n(png).alias("n_png"),
        n(name.endswith("_mask.png")).alias("n_mask"),
        n(_ends(name, ".arw", ".ARW")).alias("n_arw"),
        n(_ends(name, ".raw", ".RAW")).alias("n_raw"),
        n(_ends(name, ".jpg", ".JPG")).alias("n_jpg_any"),
        b(name.endswith(".jpg")).alias("b_jpg"),
        b(name.endswith(".json")).alias("b_json"),
        b(png & ~name.contains("_mask")).alias("b_png"),
        b(png & name.contains("_mask")).alias("b_mask"),
        F.min(F.when(is_file & name.endswith(".json"), F.col("rel_path"))).alias("first_json"),
    )


def copy_stats(folders: DataFrame) -> DataFrame:
    """One row per (location, stage, batch) of folder statistics below it."""
    batch = first_part("folder")
    sub = below("folder", batch)
    one_level = (sub != "") & ~sub.contains("/")
    counted_sub = one_level & F.col("dir_exists")

    def at(s: str) -> Column:
        return sub == s

    def under(s: str) -> Column:
        return (sub == s) | sub.startswith(s + "/")

    def total(cond: Column, c: str) -> Column:
        return F.sum(F.when(cond, F.col(c)).otherwise(0))

    def exists(cond: Column) -> Column:
        return F.bool_or(cond & F.col("dir_exists"))

    return folders.withColumn("batch", batch).groupBy("location", "stage", "batch").agg(
        F.sum("n_files").alias("file_count"),
        F.sum("b_files").alias("bytes"),
        total(sub != "", "b_files").alias("sub_bytes"),
        exists(one_level).alias("has_subdir"),
        total(at(""), "n_arw").alias("arw_top"),
        total(at(""), "n_raw").alias("raw_top"),
        total(at(""), "n_jpg_any").alias("jpg_top"),
        total(counted_sub, "n_arw").alias("arw_sub"),
        total(counted_sub, "n_raw").alias("raw_sub"),
        total(counted_sub, "n_jpg_any").alias("jpg_sub"),
        total(at("images"), "n_jpg").alias("images"),
        total(at("metadata"), "n_json").alias("metadata"),
        total(at("meta_masks/semantic_masks"), "n_png").alias("meta_masks"),
        total(under("images"), "b_files").alias("images_bytes"),
        total(under("metadata"), "b_files").alias("metadata_bytes"),
        total(under("meta_masks"), "b_files").alias("masks_bytes"),
        exists(at("images")).alias("has_images_dir"),
        exists(at("metadata")).alias("has_metadata_dir"),
        exists(at("meta_masks/semantic_masks")).alias("has_masks_dir"),
        F.min(F.when(at("metadata"), F.col("first_json"))).alias("metadata_json"),
        F.min(F.when(at(""), F.col("first_json"))).alias("top_json"),
        total(at(""), "n_jpg").alias("c_jpg"),
        total(at(""), "n_json").alias("c_json"),
        total(at(""), "n_png").alias("c_png_all"),
        total(at(""), "n_mask").alias("c_mask"),
        total(at(""), "b_jpg").alias("cb_jpg"),
        total(at(""), "b_json").alias("cb_json"),
        total(at(""), "b_png").alias("cb_png"),
        total(at(""), "b_mask").alias("cb_mask"),
    )


_ZERO_FILLED = (
    "file_count", "bytes", "sub_bytes", "arw_top", "raw_top", "jpg_top", "arw_sub", "raw_sub", "jpg_sub",
    "images", "metadata", "meta_masks", "images_bytes", "metadata_bytes", "masks_bytes", "c_jpg", "c_json",
    "c_png_all", "c_mask", "cb_jpg", "cb_json", "cb_png", "cb_mask",
)
_FALSE_FILLED = ("has_subdir", "has_images_dir", "has_metadata_dir", "has_masks_dir")


def top_level(folders: DataFrame) -> DataFrame:
    """(location, stage, name, is_dir) of every entry directly below a stage root."""
    own = F.col("is_entry") & ~F.col("folder").contains("/") & (F.col("folder") != "")
    return folders.where(own).select(
        "location", "stage", F.col("folder").alias("name"), F.col("dir_exists").alias("is_dir")
    )


def batch_folders(folders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(location, stage, batch, state, date) of valid batch folders, from the
    folder-level table; same rows as ``sources.archive.lts_batch_folders``."""
    return top_level(folders).where(F.col("is_dir") & is_batch_name("name", rules)).select(
        "location", "stage", F.col("name").alias("batch"),
        batch_state("name").alias("state"), batch_date_text("name").alias("date"),
    )


def invalid_dirs(folders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(location, stage, name) of top-level directories failing the batch rule."""
    return top_level(folders).where(F.col("is_dir") & ~is_batch_name("name", rules)).select(
        "location", "stage", "name"
    )


def archive_copies(folders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Every valid batch folder (empty ones included) with its statistics,
    from the folder-level table of :func:`folder_stats`."""
    valid = batch_folders(folders, rules)
    stats = copy_stats(folders.where(F.col("folder").contains("/") | F.col("dir_exists")))
    joined = valid.join(stats, ["location", "stage", "batch"], "left")
    return joined.select(
        "location", "stage", "batch", "state", "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in _ZERO_FILLED],
        *[F.coalesce(F.col(c), F.lit(False)).alias(c) for c in _FALSE_FILLED],
        "metadata_json", "top_json",
    )


def folder_size(folders: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(location, stage, rel_path, size_gib) of every directory of every valid
    batch copy, the batch folder included: bytes of all files below it at any
    depth; 0 for an empty folder.

    Each folder's direct bytes are added to the folder and all its ancestors,
    so the work grows with the number of folders times their depth, never with
    pairs of folders.
    """
    direct = folders.select("location", "stage", "folder", "b_files")
    parts = F.split(F.col("folder"), "/", -1)
    ancestors = F.transform(
        F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/")
    )
    recursive = (
        direct.where(F.col("b_files") > 0)
        .select("location", "stage", F.explode(ancestors).alias("rel_path"), "b_files")
        .groupBy("location", "stage", "rel_path")
        .agg(F.sum("b_files").alias("bytes"))
    )
    batches = batch_folders(folders, rules).select("location", "stage", "batch")
    dirs = folders.where(F.col("dir_exists")).select(
        "location", "stage", F.col("folder").alias("rel_path"), first_part("folder").alias("batch")
    )
    dirs = dirs.join(batches, ["location", "stage", "batch"], "left_semi")
    return dirs.join(recursive, ["location", "stage", "rel_path"], "left").select(
        "location", "stage", "rel_path", gib_or_zero(F.col("bytes")).alias("size_gib")
    )


def upload_subfolder_size(copies: DataFrame) -> DataFrame:
    """(location, batch, subfolder_gib): bytes of an upload copy's files that
    lie in subfolders rather than directly in the batch folder."""
    return copies.where(F.col("stage") == "uploads").select(
        "location", "batch", gib_or_zero(F.col("sub_bytes")).alias("subfolder_gib")
    )


def developed_location(folders: DataFrame, locations: DataFrame, copies: DataFrame) -> DataFrame:
    """(path, batch, developed_lts_loc, IsPreprocessed) for each upload copy.

    ``developed_lts_loc`` is the mount of lowest rank holding a developed
    entry named like the batch, even an empty folder or a file; null if none.
    """
    ranks = locations.select("location", "location_rank")
    dev = (
        top_level(folders).where(F.col("stage") == "developed")
        .join(ranks, "location")
        .groupBy(F.col("name").alias("batch"))
        .agg(F.min_by("location", "location_rank").alias("developed_lts_loc"))
    )
    up = copies.where(F.col("stage") == "uploads").select(F.col("location").alias("path"), "batch")
    return up.join(dev, "batch", "left").select(
        "path", "batch", "developed_lts_loc", F.col("developed_lts_loc").isNotNull().alias("IsPreprocessed")
    )


def lts_upload_details(copies: DataFrame, dev_location: DataFrame) -> DataFrame:
    """Per archive upload copy: raw and JPG counts in the counted scope, total
    size and where the batch was developed.

    The counted scope is the files directly in the batch folder when it has no
    subfolder, otherwise only the files directly in its subfolders (even if
    one is empty).  Extensions count in all-lower or all-upper case only.
    ``raw_count`` is the ARW count if above 0, else the RAW count.
    """
    up = copies.where(F.col("stage") == "uploads")

    def scoped(top: str, sub: str) -> Column:
        return F.when(F.col("has_subdir"), F.col(sub)).otherwise(F.col(top))

    arw, raw, jpg = scoped("arw_top", "arw_sub"), scoped("raw_top", "raw_sub"), scoped("jpg_top", "jpg_sub")
    rows = up.select(
        F.col("location").alias("path"),
        "batch",
        F.when(arw > 0, arw).otherwise(raw).alias("raw_count"),
        jpg.alias("jpg_count"),
        gib_or_zero(F.col("bytes")).alias("totalSizeGiB"),
    )
    return rows.join(dev_location, ["path", "batch"], "left").select(
        "path", "batch", "raw_count", "jpg_count", "developed_lts_loc", "totalSizeGiB",
        F.coalesce(F.col("IsPreprocessed"), F.lit(False)).alias("IsPreprocessed"),
    )


def sample_sidecar(copies: DataFrame) -> DataFrame:
    """(stage, location, batch, rel_path): the sidecar that decides a copy's
    format, the smallest ``.json`` path directly in ``metadata/`` (developed) or
    in the batch folder (cutouts).  Copies without a candidate have no row."""
    sampled = F.when(F.col("stage") == "developed", F.col("metadata_json")).when(
        F.col("stage") == "cutouts", F.col("top_json")
    )
    return copies.select("stage", "location", "batch", sampled.alias("rel_path")).where(F.col("rel_path").isNotNull())


def copy_format_types(copies: DataFrame, sidecars: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(stage, location, batch, format_type) of every developed and cutout copy:
    'new' if the sampled sidecar is a JSON object with the stage's key, 'old'
    if an object without it, 'unknown' if absent, unreadable or no object."""
    targets = copies.where(F.col("stage").isin("developed", "cutouts"))
    samples = sample_sidecar(targets)
    content = sidecars.select("location", "stage", "rel_path", "content")
    with_content = samples.join(content, ["location", "stage", "rel_path"], "left")
    key = F.when(F.col("stage") == "developed", F.lit(rules.developed_key)).otherwise(F.lit(rules.cutout_key))
    typed = with_content.select(
        "stage", "location", "batch", sidecar_format(F.col("content"), key).alias("format_type")
    )
    return targets.select("stage", "location", "batch").join(typed, ["stage", "location", "batch"], "left").select(
        "stage", "location", "batch", F.coalesce(F.col("format_type"), F.lit("unknown")).alias("format_type")
    )


def _has_matching(*counts: Column | str) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in counts]
    return F.least(*cols) == F.greatest(*cols)


def _cutout_png() -> Column:
    return F.col("c_png_all") - F.col("c_mask")


def counts_match(copies: DataFrame) -> DataFrame:
    """(stage, location, batch, has_matching): developed copies whose image,
    metadata and mask counts are equal; cutout copies whose four counts are."""
    dev = copies.where(F.col("stage") == "developed").select(
        "stage", "location", "batch", _has_matching("images", "metadata", "meta_masks").alias("has_matching")
    )
    cut = copies.where(F.col("stage") == "cutouts").select(
        "stage", "location", "batch",
        _has_matching("c_jpg", _cutout_png(), "c_json", "c_mask").alias("has_matching"),
    )
    return dev.unionByName(cut)


def lts_unprocessed_flag(copies: DataFrame) -> DataFrame:
    """(path, batch, UnProcessed): a developed copy is unprocessed unless both
    ``metadata`` and ``meta_masks/semantic_masks`` directories exist."""
    return copies.where(F.col("stage") == "developed").select(
        F.col("location").alias("path"), "batch",
        (~(F.col("has_metadata_dir") & F.col("has_masks_dir"))).alias("UnProcessed"),
    )


def lts_developed_details(copies: DataFrame, formats: DataFrame) -> DataFrame:
    """Per archive developed copy: direct image, metadata and mask counts
    (case-sensitive, deeper files not counted), recursive folder sizes,
    matching, processed state and format."""
    dev = copies.where(F.col("stage") == "developed").join(formats, ["stage", "location", "batch"], "left")
    return dev.select(
        F.col("location").alias("path"),
        "batch",
        "images",
        "metadata",
        "meta_masks",
        _has_matching("images", "metadata", "meta_masks").alias("HasMatching"),
        (~(F.col("has_metadata_dir") & F.col("has_masks_dir"))).alias("UnProcessed"),
        F.coalesce(F.col("format_type"), F.lit("unknown")).alias("FormatType"),
        gib_or_zero(F.col("images_bytes")).alias("ImagesFolderSizeGiB"),
        gib_or_zero(F.col("metadata_bytes")).alias("MetadataFolderSizeGiB"),
        gib_or_zero(F.col("masks_bytes")).alias("MetaMasksFolderSizeGiB"),
    )


def lts_cutout_details(copies: DataFrame, formats: DataFrame) -> DataFrame:
    """Per archive cutout copy: counts and sizes of crop files directly in the
    batch folder.  A ``_mask.png`` file is a mask for counts; any ``.png`` whose
    name contains ``_mask`` is mask size."""
    cut = copies.where(F.col("stage") == "cutouts").join(formats, ["stage", "location", "batch"], "left")
    png = _cutout_png()
    return cut.select(
        F.col("location").alias("path"),
        "batch",
        F.col("c_jpg").alias("jpg_count"),
        png.alias("png_count"),
        F.col("c_json").alias("json_count"),
        F.col("c_mask").alias("mask_count"),
        _has_matching("c_jpg", png, "c_json", "c_mask").alias("HasMatching"),
        F.coalesce(F.col("format_type"), F.lit("unknown")).alias("FormatType"),
        gib_or_zero(F.col("cb_jpg")).alias("jpg_size_gib"),
        gib_or_zero(F.col("cb_png")).alias("png_size_gib"),
        gib_or_zero(F.col("cb_json")).alias("json_size_gib"),
        gib_or_zero(F.col("cb_mask")).alias("mask_size_gib"),
    )


def archive_stage_totals(copies: DataFrame) -> DataFrame:
    """(stage, location, batch, file_count, size_gib) of every valid batch copy."""
    return copies.select("stage", "location", "batch", "file_count", gib_or_zero(F.col("bytes")).alias("size_gib"))


def audited_copies(entries: DataFrame, stage: str, rules: Rules = Rules()) -> DataFrame:
    """(location, batch, has_subdir, has_images_dir, has_metadata_dir,
    has_masks_dir) of every valid batch folder of ``stage``.

    Only directory rows are read, and repeats do not matter, so the audits
    below learn which folders exist without reducing the files.
    """
    sub = below("rel_path", F.col("batch"))
    dirs = entries.where((F.col("stage") == stage) & F.col("is_dir")).select(
        "location", "rel_path", first_part("rel_path").alias("batch")
    )
    return (
        dirs.where(is_batch_name("batch", rules))
        .groupBy("location", "batch")
        .agg(
            F.bool_or(F.col("rel_path") == F.col("batch")).alias("own"),
            F.bool_or((sub != "") & ~sub.contains("/")).alias("has_subdir"),
            F.bool_or(sub == "images").alias("has_images_dir"),
            F.bool_or(sub == "metadata").alias("has_metadata_dir"),
            F.bool_or(sub == "meta_masks/semantic_masks").alias("has_masks_dir"),
        )
        .where("own")
        .drop("own")
    )


def upload_count_scope(entries: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(location, batch, rel_path) of the upload files in the counted scope.

    Files out of scope go before repeated rows are removed, which is the only
    shuffle of files."""
    uploads = entries.where(F.col("stage") == "uploads")
    files = uploads.where(~F.col("is_dir")).select(
        "location", "rel_path", first_part("rel_path").alias("batch"), parent("rel_path").alias("folder")
    )
    depth = F.size(F.split("rel_path", "/", -1))
    subdirs = uploads.where(F.col("is_dir") & (depth == 2)).select(
        "location", F.col("rel_path").alias("folder"), F.lit(True).alias("_subdir")
    ).distinct()
    flags = audited_copies(entries, "uploads", rules).select("location", "batch", "has_subdir")
    candidates = files.where(F.size(F.split("folder", "/", -1)) <= 2).join(flags, ["location", "batch"])
    with_dir = candidates.join(subdirs, ["location", "folder"], "left")
    in_scope = F.when(F.col("has_subdir"), F.coalesce(F.col("_subdir"), F.lit(False))).otherwise(
        F.col("folder") == F.col("batch")
    )
    return with_dir.where(in_scope).select("location", "batch", "rel_path").distinct()


def _strip_suffix(name: Column, suffix: str) -> Column:
    return F.left(name, F.length(name) - F.lit(len(suffix)))


def missing_developed_files(entries: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(location, batch, kind, stem) of developed files without companions.

    With both ``images`` and ``metadata`` directories: 'missing_images' for
    metadata stems without an image, 'missing_metadata' for image stems
    without metadata.  With ``meta_masks/semantic_masks``: 'missing_meta_masks'
    for image stems without a mask.  Only direct children count.
    """
    files = entries.where((F.col("stage") == "developed") & ~F.col("is_dir"))
    batch = first_part("rel_path")
    sub = below(parent("rel_path"), batch)
    name = base_name("rel_path")
    kinds = files.select(
        "location",
        batch.alias("batch"),
        stem(name).alias("stem"),
        ((sub == "images") & name.endswith(".jpg")).alias("i"),
        ((sub == "metadata") & name.endswith(".json")).alias("j"),
        ((sub == "meta_masks/semantic_masks") & name.endswith(".png")).alias("m"),
    ).where(F.col("i") | F.col("j") | F.col("m"))
    stems = kinds.groupBy("location", "batch", "stem").agg(
        F.bool_or("i").alias("i"), F.bool_or("j").alias("j"), F.bool_or("m").alias("m")
    )
    flags = audited_copies(entries, "developed", rules)
    both = F.col("has_images_dir") & F.col("has_metadata_dir")
    kind = F.array(
        F.when(both & F.col("j") & ~F.col("i"), F.lit("missing_images")),
        F.when(both & F.col("i") & ~F.col("j"), F.lit("missing_metadata")),
        F.when(F.col("has_masks_dir") & F.col("i") & ~F.col("m"), F.lit("missing_meta_masks")),
    )
    return (
        stems.join(flags, ["location", "batch"])
        .select("location", "batch", F.explode(F.array_compact(kind)).alias("kind"), "stem")
    )


def missing_cutout_files(entries: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(location, batch, kind, stem) for every crop stem of a cutout copy
    lacking its jpg, png, json or mask file (direct children, case-sensitive)."""
    files = entries.where((F.col("stage") == "cutouts") & ~F.col("is_dir"))
    batch = first_part("rel_path")
    name = base_name("rel_path")
    kind = (
        F.when(name.endswith("_mask.png"), "mask")
        .when(name.endswith(".jpg"), "jpg")
        .when(name.endswith(".png"), "png")
        .when(name.endswith(".json"), "json")
    )
    crop_stem = (
        F.when(name.endswith("_mask.png"), _strip_suffix(name, "_mask.png"))
        .when(name.endswith(".jpg"), _strip_suffix(name, ".jpg"))
        .when(name.endswith(".png"), _strip_suffix(name, ".png"))
        .when(name.endswith(".json"), _strip_suffix(name, ".json"))
    )
    rows = files.where(parent("rel_path") == batch).select(
        "location", batch.alias("batch"), crop_stem.alias("stem"), kind.alias("kind")
    ).where(F.col("kind").isNotNull())
    stems = rows.groupBy("location", "batch", "stem").agg(
        *[F.bool_or(F.col("kind") == k).alias(k) for k in ("jpg", "png", "json", "mask")]
    )
    valid = audited_copies(entries, "cutouts", rules)
    missing = F.array(*[F.when(~F.col(k), F.lit(f"missing_{k}")) for k in ("jpg", "png", "json", "mask")])
    return stems.join(valid, ["location", "batch"], "left_semi").select(
        "location", "batch", F.explode(F.array_compact(missing)).alias("kind"), "stem"
    )


def copy_divergence(entries: DataFrame, locations: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """(stage, batch, rel_path, present_on) of files that some but not all
    copies of a batch hold, for batches with folders on two or more mounts.
    ``present_on`` lists the holding mounts in search order; sizes do not matter.

    Files of batches with a single copy go before the shuffle."""
    ranks = locations.select("location", "location_rank")
    held = lts_batch_folders(entries, rules).join(ranks, "location").groupBy("stage", "batch").agg(
        F.array_sort(F.collect_list(F.struct("location_rank", "location"))).alias("_copies")
    ).where(F.size("_copies") >= 2)
    files = entries.where(~F.col("is_dir") & F.col("rel_path").contains("/")).select(
        "stage", "rel_path", "location", first_part("rel_path").alias("batch")
    )
    by_file = (
        files.join(held, ["stage", "batch"], "left_semi")
        .groupBy("stage", "batch", "rel_path")
        .agg(F.collect_set("location").alias("_present"))
    )
    present = F.transform(
        F.filter(F.col("_copies"), lambda c: F.array_contains(F.col("_present"), c["location"])),
        lambda c: c["location"],
    )
    return (
        by_file.join(held, ["stage", "batch"])
        .select("stage", "batch", "rel_path", present.alias("present_on"), F.size("_copies").alias("_n"))
        .where((F.size("present_on") >= 1) & (F.size("present_on") < F.col("_n")))
        .select("stage", "batch", "rel_path", "present_on")
    )
