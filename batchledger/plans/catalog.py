"""One entry function per query: ``fn(spark, data_dir) -> DataFrame``.

Each reads the inventory tables from ``data_dir`` (``<name>.parquet`` per
table) and returns the query's rows with its declared columns.  Queries that
write outputs (jobs, snapshots, manifests, texts) write into a fresh folder
below the session's shared checkpoint folder and return what they read back.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchledger.functions.paths import depth, extension, file_name, segments, stem
from batchledger.operators import archive as A
from batchledger.operators import cloud as C
from batchledger.operators import drift as D
from batchledger.operators import reconcile as R
from batchledger.operators import reports as P
from batchledger.operators import status as S
from batchledger.operators import species as K
from batchledger.operators import summary as M
from batchledger.plans import jobs, views
from batchledger.rules import DEFAULT_AS_OF, Rules
from batchledger.schemas import DETAIL_TABLES
from batchledger.session import materialize, run_folder
from batchledger.sources import listing as L
from batchledger.sources import snapshots
from batchledger.sources.archive import lts_batch_folders, lts_invalid_dirs as _invalid_dirs
from batchledger.sources.tables import Inventory, load_inventory, read_table

RULES = Rules()


def _dated_table(df: DataFrame, name: str, as_of: _dt.date) -> DataFrame:
    """Compute ``df`` once, write it as the dated CSV table ``name`` into a
    fresh run folder and return the computed rows."""
    rows = materialize(df, name)
    snapshots.write_table(rows, run_folder(rows.sparkSession, name), name, as_of)
    return rows


def _dated_text(df: DataFrame, name: str, as_of: _dt.date) -> DataFrame:
    """Compute report rows once, write their (position, line) text under
    ``as_of`` into a fresh run folder and return the computed rows."""
    rows = materialize(df, name)
    snapshots.write_lines(rows.select("position", "line"), run_folder(rows.sparkSession, name), name, as_of)
    return rows


def _inv(spark: SparkSession, data_dir: str) -> Inventory:
    return load_inventory(spark, data_dir)


# ---- listing -------------------------------------------------------------


def listing_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (stage, line) of the raw listing."""
    return L.listing_scan(_inv(spark, data_dir).listing, RULES)


def listing_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned (stage, line)."""
    return L.listing_clean(_inv(spark, data_dir).listing, RULES)


def listing_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stage, path, size_bytes) of parsed lines."""
    return L.listing_parse(_inv(spark, data_dir).listing, RULES)


def listing_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantined lines with their reason."""
    return L.listing_rejects(_inv(spark, data_dir).listing, RULES)


def prefix_listing(spark: SparkSession, data_dir: str, levels: int = 2) -> DataFrame:
    """Distinct leading prefixes of every container's raw lines."""
    return L.prefix_listing(_inv(spark, data_dir).listing, levels)


def path_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments, depth, file name, stem and extension of every cloud path and
    archive relative path."""
    inv = _inv(spark, data_dir)
    cloud_paths = L.listing_parse(inv.listing, RULES).select(F.lit("azure").alias("location"), "stage", "path")
    archive_paths = inv.entries.select("location", "stage", F.col("rel_path").alias("path"))
    paths = cloud_paths.unionByName(archive_paths).distinct()
    name = file_name("path")
    return paths.select(
        "location", "stage", "path", segments("path").alias("segments"), depth("path").cast("int").alias("depth"),
        name.alias("file_name"), stem(name).alias("stem"), extension(name).alias("extension"),
    )


# ---- cloud ---------------------------------------------------------------


_KEYED = ("stage", "path", "batch", "state", "size_bytes")


def cloud_batch_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed cloud files whose first segment is a state and a real date, with batch and state."""
    return C.cloud_batch_key(L.listing_parse(_inv(spark, data_dir).listing, RULES)).select(*_KEYED)


def site_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed cloud files of batches whose state is on the site list."""
    inv = _inv(spark, data_dir)
    return C.site_allowlist(C.cloud_batch_key(L.listing_parse(inv.listing, RULES)), inv.sites).select(*_KEYED)


def developed_folder_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Developed cloud files that lie in a recognised developed folder."""
    inv = _inv(spark, data_dir)
    allowed = C.site_allowlist(C.cloud_batch_key(L.listing_parse(inv.listing, RULES)), inv.sites)
    return C.developed_folder_filter(allowed, RULES)


def _cloud(spark: SparkSession, data_dir: str) -> views.CloudView:
    return views.cloud_view(_inv(spark, data_dir), RULES)


def batch_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (stage, batch): the file list, file count, total GiB and processed flag."""
    return C.batch_manifest(_cloud(spark, data_dir).files, RULES)


def cloud_processed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (stage, batch): whether any path has a processing-output folder."""
    return C.cloud_processed_flag(_cloud(spark, data_dir).stats)


def preprocessed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud upload batches that also have a developed batch in the cloud."""
    return C.preprocessed_batches(_cloud(spark, data_dir).stats)


def unpreprocessed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud upload batches without a developed batch in the cloud."""
    return C.unpreprocessed_batches(_cloud(spark, data_dir).stats)


def lifecycle_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(lifecycle, batch) of the four cloud lifecycle classes."""
    return C.lifecycle_classes(_cloud(spark, data_dir).stats)


def lifecycle_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch count and upload TiB of each lifecycle class, empty classes included."""
    return C.lifecycle_totals(_cloud(spark, data_dir).stats).select("lifecycle", "batch_count", "size_tib")


def lifecycle_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The four lifecycle lines, also written as dated text."""
    return _dated_text(P.lifecycle_report(C.lifecycle_totals(_cloud(spark, data_dir).stats)), "lifecycle_report", as_of)


def cloud_upload_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cloud upload detail table: raw and JPG counts, size, developed flag."""
    return C.cloud_upload_details(_cloud(spark, data_dir).stats)


def cloud_developed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cloud developed detail table: image, metadata and mask counts and sizes."""
    return C.cloud_developed_details(_cloud(spark, data_dir).stats)


def cloud_cutout_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cloud cutout detail table: counts and sizes of the four crop kinds."""
    return C.cloud_cutout_details(_cloud(spark, data_dir).stats)


# ---- archive -------------------------------------------------------------


def _archive(spark: SparkSession, data_dir: str) -> views.ArchiveView:
    return views.archive_view(_inv(spark, data_dir), RULES)


def _listed_entries(inv: Inventory) -> DataFrame:
    return inv.entries.join(inv.locations.select("location"), "location", "left_semi")


def lts_batch_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid batch folders of every mount and stage."""
    return lts_batch_folders(_listed_entries(_inv(spark, data_dir)), RULES)


def lts_invalid_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level archive directories that are not valid batch folders, as warnings."""
    return _invalid_dirs(_listed_entries(_inv(spark, data_dir)), RULES)


def folder_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recursive GiB of every folder of every archive batch copy."""
    return A.folder_size(_archive(spark, data_dir).folders, RULES)


def upload_subfolder_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """GiB of each archive upload copy held in its subfolders."""
    return A.upload_subfolder_size(_archive(spark, data_dir).copies)


def upload_count_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """The files of each archive upload copy that its counts cover."""
    return A.upload_count_scope(_listed_entries(_inv(spark, data_dir)), RULES)


def developed_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each archive upload copy, the first mount holding the developed batch."""
    return _archive(spark, data_dir).developed_location()


def lts_upload_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive upload detail table."""
    return _archive(spark, data_dir).details()["lts_uploads"]


def lts_developed_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive developed detail table."""
    return _archive(spark, data_dir).details()["lts_developed"]


def lts_cutout_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The archive cutout detail table."""
    return _archive(spark, data_dir).details()["lts_cutouts"]


def lts_unprocessed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each archive developed copy lacks its metadata or mask folder."""
    return A.lts_unprocessed_flag(_archive(spark, data_dir).copies)


def counts_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each archive developed or cutout copy has equal per-kind counts."""
    return A.counts_match(_archive(spark, data_dir).copies)


def sample_sidecar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sidecar that decides each archive developed or cutout copy's format."""
    copies = _archive(spark, data_dir).copies
    return A.sample_sidecar(copies.where(F.col("stage").isin("developed", "cutouts")))


def format_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """new, old or unknown format of each archive developed or cutout copy."""
    return _archive(spark, data_dir).formats


def missing_developed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stems of archive developed copies missing their image, metadata or mask."""
    return A.missing_developed_files(_listed_entries(_inv(spark, data_dir)), RULES)


def missing_cutout_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crop stems of archive cutout copies missing one of their four files."""
    return A.missing_cutout_files(_listed_entries(_inv(spark, data_dir)), RULES)


def copy_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that some but not all archive copies of a batch hold."""
    inv = _inv(spark, data_dir)
    return A.copy_divergence(_listed_entries(inv), inv.locations, RULES)


def unarchived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cloud files of valid batches without a copy of the same stage and
    relative path on any archive mount.

    Both sides are keyed by the full path, so a large batch spreads over all
    tasks.  Repeats of an archive entry never differ in being a file, so files
    are selected before the de-duplication and the test reaches the scan.
    """
    inv = _inv(spark, data_dir)
    allowed = C.site_allowlist(C.cloud_batch_key(L.listing_parse(inv.listing, RULES)), inv.sites)
    cloud_files = allowed.groupBy("stage", "path").agg(
        F.min("batch").alias("batch"), F.max("size_bytes").alias("size_bytes")
    )
    archived = (
        _listed_entries(inv).where(~F.col("is_dir")).select("stage", F.col("rel_path").alias("path")).distinct()
    )
    return cloud_files.join(archived, ["stage", "path"], "left_anti").select("stage", "batch", "path", "size_bytes")


# ---- reconciliation and status --------------------------------------------


def _details(spark: SparkSession, data_dir: str) -> tuple[Inventory, dict[str, DataFrame]]:
    inv = _inv(spark, data_dir)
    return inv, views.all_details(inv, RULES)


def _reconciled(spark: SparkSession, data_dir: str) -> tuple[Inventory, views.Reconciled]:
    inv, details = _details(spark, data_dir)
    return inv, views.reconciled(details, inv.locations)


def dedupe_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one archive upload row per batch."""
    return R.dedupe_uploads(_details(spark, data_dir)[1]["lts_uploads"])


def upload_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive upload rows with empty-looking ones replaced by the cloud's numbers."""
    d = _details(spark, data_dir)[1]
    return R.upload_backfill(R.dedupe_uploads(d["lts_uploads"]), d["cloud_uploads"])


def dedupe_developed(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most one archive developed row per batch, chosen by content."""
    inv, d = _details(spark, data_dir)
    return R.dedupe_developed(d["lts_developed"], inv.locations)


def developed_duplicates(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The duplicate audit, also written as a dated table."""
    audit = R.developed_duplicates(_details(spark, data_dir)[1]["lts_developed"])
    return _dated_table(audit, "developed_duplicates", as_of)


def exclude_duplicate_cutouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cutout rows of both stores left after removing batches held twice on the archive."""
    d = _details(spark, data_dir)[1]
    lts, az = R.exclude_duplicate_cutouts(d["lts_cutouts"], d["cloud_cutouts"])
    return lts.select(F.lit("lts").alias("side"), "path", "batch").unionByName(
        az.select(F.lit("azure").alias("side"), "path", "batch")
    )


def drop_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """(stage, batch) removed from reconciliation because the archive side is all zero."""
    rec = _reconciled(spark, data_dir)[1]
    return R.drop_empty_batches(rec.uploads_joined, rec.developed_joined, rec.cutouts_joined)


def reconcile_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and cloud upload rows joined per batch."""
    return _reconciled(spark, data_dir)[1].uploads.select(*R.RECONCILED_UPLOAD_COLUMNS)


def reconcile_developed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and cloud developed rows joined per batch."""
    return _reconciled(spark, data_dir)[1].developed.select(*R.RECONCILED_DEVELOPED_COLUMNS)


def reconcile_cutouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and cloud cutout rows joined per batch."""
    return _reconciled(spark, data_dir)[1].cutouts.select(*R.RECONCILED_CUTOUT_COLUMNS)


def version_calendar(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Rig version ranges with open ends closed at the run date."""
    return S.version_calendar(_inv(spark, data_dir).versions, as_of)


def _status(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    inv, rec = _reconciled(spark, data_dir)
    return views.status_of(rec, inv.versions, as_of)


def batch_status(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The flagship status table, also written as a dated table."""
    return _dated_table(_status(spark, data_dir, as_of), "batch_status", as_of)


def version_lookup(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The rig version in use on each batch's date at its state."""
    inv, rec = _reconciled(spark, data_dir)
    batches = rec.uploads.select("batch").unionByName(rec.developed.select("batch")).unionByName(
        rec.cutouts.select("batch")
    )
    return S.version_lookup(batches, S.version_calendar(inv.versions, as_of))


def preprocessed_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each batch is preprocessed, recomputed across both stores."""
    return S.preprocessed_flag(_status(spark, data_dir))


def processed_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches per state that are processed and not processed."""
    return M.processed_by_state(_status(spark, data_dir))


def storage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """TiB per stage, each reconciled batch counted once."""
    rec = _reconciled(spark, data_dir)[1]
    return M.storage_totals(rec.uploads, rec.developed, rec.cutouts)


def archive_gap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stage, batches in the cloud but not on the archive."""
    return M.archive_gap_counts(_status(spark, data_dir))


def backlog_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches not yet preprocessed or processed, and those of unknown state."""
    return M.backlog_counts(_status(spark, data_dir))


def image_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw images uploaded and developed images over all batches."""
    return M.image_totals(_status(spark, data_dir))


def summary_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The dated storage summary lines, also written as dated text."""
    rec = _reconciled(spark, data_dir)[1]
    report = P.summary_report(M.storage_totals(rec.uploads, rec.developed, rec.cutouts), as_of)
    return _dated_text(report, "summary_report", as_of)


def actionable_report(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """The dated action list lines, also written as dated text."""
    status = materialize(_status(spark, data_dir, as_of), "batch_status")
    report = P.actionable_report(M.backlog_counts(status), M.archive_gap_counts(status), M.image_totals(status), as_of)
    return _dated_text(report, "actionable_report", as_of)


def capture_calendar(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Batches per state and capture month: uploaded, developed, processed, archived."""
    return M.capture_calendar(_status(spark, data_dir, as_of))


def stale_listing_batches(
    spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF, max_age_days: int = 7
) -> DataFrame:
    """Cloud batches that no recent listing line mentions."""
    inv, history = _inv(spark, data_dir), read_table(spark, data_dir, "listing_history")
    return C.stale_listing_batches(inv.listing, history, inv.sites, as_of, max_age_days, RULES)


def archive_size_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived files whose size differs from another copy's, to find partial or corrupt ones."""
    inv, checks = _inv(spark, data_dir), read_table(spark, data_dir, "archive_checks")
    return D.archive_size_drift(inv.entries, checks, inv.locations, inv.listing, RULES)


def species_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plant crops and batches per state and species."""
    inv = _inv(spark, data_dir)
    return K.species_distribution(inv.sidecars, inv.locations, RULES)


def unexpected_developed_files(spark: SparkSession, data_dir: str, rules: Rules = RULES) -> DataFrame:
    """Developed cloud files that the extensions set for each folder do not
    expect, to find misnamed and misplaced ones."""
    inv = _inv(spark, data_dir)
    allowed = C.site_allowlist(C.cloud_batch_key(L.listing_parse(inv.listing, rules)), inv.sites)
    return C.unexpected_developed_files(C.developed_folder_filter(allowed, rules), rules)


# ---- outputs -------------------------------------------------------------


def report_text_write(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the action list as text under ``as_of`` and read it back."""
    root = run_folder(spark, "report_text_write")
    status = materialize(_status(spark, data_dir, as_of), "batch_status")
    report = P.actionable_report(M.backlog_counts(status), M.archive_gap_counts(status), M.image_totals(status), as_of)
    lines = materialize(report, "actionable_report").select("position", "line")
    snapshots.write_lines(lines, root, "actionable_report", as_of)
    return snapshots.read_lines(spark, root, "actionable_report", as_of, first_position=0)


def _write_details(spark: SparkSession, data_dir: str, root: str, as_of: _dt.date) -> None:
    for name, df in _details(spark, data_dir)[1].items():
        snapshots.write_table(df, root, name, as_of)


def _read_back_rows(spark: SparkSession, root: str, as_of: _dt.date) -> DataFrame:
    rows = None
    for name in DETAIL_TABLES:
        part = snapshots.as_text_rows(snapshots.read_table(spark, root, name, as_of), name, as_of)
        rows = part if rows is None else rows.unionByName(part)
    return rows


def snapshot_write(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write the six detail tables under ``as_of`` and return them read back as text rows."""
    root = run_folder(spark, "snapshot_write")
    _write_details(spark, data_dir, root, as_of)
    return _read_back_rows(spark, root, as_of)


def snapshot_read(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Read written detail tables back by name with their declared types."""
    root = run_folder(spark, "snapshot_read")
    _write_details(spark, data_dir, root, as_of)
    return _read_back_rows(spark, root, as_of)


def _inventory_jobs(spark: SparkSession, inv: Inventory, root: str, as_of: _dt.date) -> None:
    """The cloud and archive jobs for ``as_of``; they share no input or output,
    so they are submitted from two threads and run side by side."""
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [
            pool.submit(jobs.cloud_inventory_job, spark, inv, root, as_of, RULES),
            pool.submit(jobs.archive_inventory_job, spark, inv, root, as_of, RULES),
        ]
        for future in done:
            future.result()


def snapshot_select(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Row counts of the six detail tables of ``as_of`` as written by the jobs."""
    root = run_folder(spark, "snapshot_select")
    _inventory_jobs(spark, _inv(spark, data_dir), root, as_of)
    tables = snapshots.select_snapshot(spark, root, as_of, tuple(DETAIL_TABLES))
    counts = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def manifest_jsonl(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Write lifecycle manifests as JSON lines and read them back."""
    root = run_folder(spark, "manifest_jsonl")
    cv = _cloud(spark, data_dir)
    snapshots.write_manifests(jobs.manifest_entries(cv.files, cv.stats, RULES), root, as_of)
    return snapshots.read_manifests(spark, root, as_of)


def cloud_inventory_job(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the cloud job into a fresh folder and return its per-batch totals."""
    return jobs.cloud_inventory_job(spark, _inv(spark, data_dir), run_folder(spark, "cloud_inventory"), as_of, RULES)


def archive_inventory_job(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the archive job into a fresh folder and return its per-copy totals."""
    return jobs.archive_inventory_job(spark, _inv(spark, data_dir), run_folder(spark, "archive_inventory"), as_of, RULES)


def daily_report_job(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Inventory jobs into a fresh folder, then the report job over it."""
    root = run_folder(spark, "daily_report")
    inv = _inv(spark, data_dir)
    _inventory_jobs(spark, inv, root, as_of)
    return jobs.daily_report_job(spark, root, inv.versions, inv.locations, as_of)


def scheduled_inventory_run(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Run the three jobs for ``as_of`` into a fresh folder and return the status table."""
    return jobs.scheduled_inventory_run(spark, _inv(spark, data_dir), run_folder(spark, "scheduled_run"), as_of, RULES)


def listing_changes_job(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Compare the listing with the last one that worked, into a fresh folder."""
    history = read_table(spark, data_dir, "listing_history")
    root = run_folder(spark, "listing_changes")
    return jobs.listing_changes_job(spark, _inv(spark, data_dir), history, root, as_of, RULES)


def archive_verification_job(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Check every cloud batch file by file against the archive, into a fresh folder."""
    checks = read_table(spark, data_dir, "archive_checks")
    root = run_folder(spark, "archive_verification")
    return jobs.archive_verification_job(spark, _inv(spark, data_dir), checks, root, as_of, RULES)


def image_backlog_job(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """List the images that lack one of their files in every store, into a fresh folder."""
    return jobs.image_backlog_job(spark, _inv(spark, data_dir), run_folder(spark, "image_backlog"), as_of, RULES)


def batch_history_job(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Replay all kept listings into each batch's status history, into a fresh folder."""
    earlier = read_table(spark, data_dir, "listing_history")
    return jobs.batch_history_job(spark, _inv(spark, data_dir), earlier, run_folder(spark, "batch_history"), as_of, RULES)


def archive_cleanup_job(spark: SparkSession, data_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """List the archive copies that another mount makes superfluous, into a fresh folder."""
    checks = read_table(spark, data_dir, "archive_checks")
    root = run_folder(spark, "archive_cleanup")
    return jobs.archive_cleanup_job(spark, _inv(spark, data_dir), checks, root, as_of, RULES)
