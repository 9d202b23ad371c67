"""The three scheduled jobs, the run that chains them, and jobs run on demand.

* ``cloud_inventory_job``: listing text -> dated cloud detail tables,
  quarantined lines, lifecycle manifests and statistics text.
* ``archive_inventory_job``: archive walk and sidecars -> dated archive detail
  tables and invalid-folder warnings.
* ``daily_report_job``: one date's six detail tables -> batch status,
  duplicate audit, summary figures and report texts.
* ``listing_changes_job``: this listing and the last one that worked -> files
  added, removed and resized.
* ``archive_verification_job``: listing, walk and checks -> batches whose every
  file is safely archived.
* ``image_backlog_job``: listing and walk -> images that lack one of their files.
* ``batch_history_job``: all kept listings -> the stretches in which each batch
  kept its status.
* ``archive_cleanup_job``: walk and checks -> batch copies that can be deleted.

Each job writes only under ``<out_root>/<name>/snapshot_date=<as_of>``, one
folder per output, replaced whole on rerun.  Intermediate tables with several
consumers are written once to the shared work folder and read back, which
cuts their lineage so a lost executor costs a re-read rather than a
recomputation of the file-level work.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchledger.operators import (
    archive, changes, cleanup, cloud, history, images, reconcile, reports, summary, verification,
)
from batchledger.plans import views
from batchledger.rules import DEFAULT_AS_OF, Rules
from batchledger.schemas import DETAIL_TABLES
from batchledger.session import checkpoint_root, materialize, settle
from batchledger.sources import snapshots
from batchledger.sources.archive import unique_entries
from batchledger.sources.listing import listing_clean, parse_lines
from batchledger.sources.tables import Inventory

log = logging.getLogger(__name__)


def manifest_entries(files: DataFrame, stats: DataFrame, rules: Rules) -> DataFrame:
    """One row for each file of each lifecycle class, as written by
    :func:`batchledger.sources.snapshots.write_manifests`: the two upload
    classes list their upload files, the two developed classes their developed
    files."""
    totals = cloud.manifest_totals(files, rules)
    classes = cloud.lifecycle_classes(stats).withColumn(
        "stage", F.when(F.col("lifecycle").isin("unpreprocessed", "preprocessed"), "uploads").otherwise("developed")
    )
    batches = classes.join(totals, ["stage", "batch"]).select(
        "lifecycle", "stage", "batch", F.struct("batch", "has_processed_folders", "total_size_gib", "file_count").alias("totals")
    )
    return files.select("stage", "batch", cloud.manifest_entry().alias("entry")).join(batches, ["stage", "batch"]).select(
        "lifecycle", "batch", "entry", "totals"
    )


def cloud_inventory_job(
    spark: SparkSession, inv: Inventory, out_root: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = Rules()
) -> DataFrame:
    """Run the cloud inventory for ``as_of`` and return (stage, batch,
    file_count, size_gib) of every cloud batch that reaches the details.

    Malformed lines never stop the job; they are written to the quarantine
    table ``listing_rejects`` with their reason.
    """
    return settle(spark, "cloud_inventory", lambda: _cloud_inventory(spark, inv, out_root, as_of, rules))


def _cloud_inventory(spark: SparkSession, inv: Inventory, out_root: str, as_of: _dt.date, rules: Rules) -> DataFrame:
    checkpoint_root(spark)
    parsed = parse_lines(listing_clean(inv.listing, rules), rules)
    parsed = materialize(parsed, "parsed_listing")
    rejects = parsed.where(F.col("reason").isNotNull()).select("stage", "line", "reason")
    snapshots.write_table(rejects, out_root, "listing_rejects", as_of)

    good = parsed.where(F.col("reason").isNull()).select("stage", "path", "size_bytes", "size_cb")
    allowed = cloud.site_allowlist(cloud.cloud_batch_key(good), inv.sites)
    files = allowed.where((F.col("stage") != "developed") | cloud.in_developed_folder(rules))
    stats = materialize(cloud.cloud_batch_stats_from_parsed(good, inv.sites, rules), "cloud_batch_stats")
    view = views.CloudView(files, stats=stats, rules=rules)
    for name, df in view.details().items():
        snapshots.write_table(df, out_root, name, as_of)

    snapshots.write_table(cloud.lifecycle_classes(stats), out_root, "lifecycle_classes", as_of)
    snapshots.write_manifests(manifest_entries(files, stats, rules), out_root, as_of)
    snapshots.write_lines(reports.lifecycle_report(cloud.lifecycle_totals(stats)), out_root, "lifecycle_statistics", as_of)
    return cloud.cloud_stage_totals(files)


def archive_inventory_job(
    spark: SparkSession, inv: Inventory, out_root: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = Rules()
) -> DataFrame:
    """Run the archive inventory for ``as_of`` and return (stage, location,
    batch, file_count, size_gib) of every valid batch folder, empty ones included.

    Top-level folders that are not valid batch names are written to
    ``lts_invalid_dirs`` as warnings and never stop the job.
    """
    return settle(spark, "archive_inventory", lambda: _archive_inventory(spark, inv, out_root, as_of, rules))


def _archive_inventory(spark: SparkSession, inv: Inventory, out_root: str, as_of: _dt.date, rules: Rules) -> DataFrame:
    checkpoint_root(spark)
    unique = unique_entries(inv.entries, inv.locations)
    folders = materialize(archive.folder_stats(unique), "archive_folders")
    invalid = archive.invalid_dirs(folders, rules)
    path = snapshots.write_table(invalid, out_root, "lts_invalid_dirs", as_of)
    log.warning("%d top-level folders are no batch folders, listed in %s", invalid.count(), path)

    view = views.archive_view(inv, rules, unique=unique, folders=folders)
    for name, df in view.details().items():
        snapshots.write_table(df, out_root, name, as_of)
    return archive.archive_stage_totals(view.copies)


def daily_report_job(
    spark: SparkSession, out_root: str, versions: DataFrame, locations: DataFrame, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Reconcile the six detail tables of ``as_of`` and write the status table,
    duplicate audit, figures and report texts; return the status rows.

    Fails before writing anything when one of the six tables is absent for
    ``as_of``; other dates are never read.
    """
    checkpoint_root(spark)
    details = snapshots.select_snapshot(spark, out_root, as_of, tuple(DETAIL_TABLES))
    rec = views.reconciled(details, locations)
    status = materialize(views.status_of(rec, versions, as_of), "batch_status")

    snapshots.write_table(reconcile.developed_duplicates(details["lts_developed"]), out_root, "developed_duplicates", as_of)
    snapshots.write_table(status, out_root, "batch_status", as_of)
    snapshots.write_table(summary.processed_by_state(status), out_root, "processed_by_state", as_of)
    storage = materialize(summary.storage_totals(rec.uploads, rec.developed, rec.cutouts), "storage_totals")
    snapshots.write_table(storage, out_root, "storage_totals", as_of)
    snapshots.write_lines(reports.summary_report(storage, as_of), out_root, "summary_report", as_of)
    action = reports.actionable_report(
        summary.backlog_counts(status), summary.archive_gap_counts(status), summary.image_totals(status), as_of
    )
    snapshots.write_lines(action, out_root, "actionable_report", as_of)
    return status


def listing_changes_job(
    spark: SparkSession, inv: Inventory, history: DataFrame, out_root: str, as_of: _dt.date = DEFAULT_AS_OF,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write what changed in the cloud since the last listing that worked as
    ``listing_changes`` and return it.

    Containers whose listing failed have no changes; they are written to
    ``failed_listings`` and logged.
    """
    failed = materialize(changes.failed_containers(inv.listing, rules), "failed_listings")
    path = snapshots.write_table(failed, out_root, "failed_listings", as_of)
    if names := [row["container"] for row in failed.collect()]:
        log.warning("no listing of %s, see %s", ", ".join(sorted(names)), path)
    found = changes.listing_changes(inv.listing, history, inv.sites, inv.entries, as_of, rules)
    return _write_result(found, out_root, "listing_changes", as_of)


def archive_verification_job(
    spark: SparkSession, inv: Inventory, checks: DataFrame, out_root: str, as_of: _dt.date = DEFAULT_AS_OF,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write which cloud batches are safely archived as ``archive_verification``
    and return it."""
    verified = verification.archive_verification(inv.listing, inv.sites, inv.entries, checks, rules)
    return _write_result(verified, out_root, "archive_verification", as_of)


def image_backlog_job(
    spark: SparkSession, inv: Inventory, out_root: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = Rules()
) -> DataFrame:
    """Write the images that lack a file in every store as ``image_backlog`` and
    return them.  The written table holds ``raw_on`` as a JSON array."""
    lacking = materialize(images.image_backlog(inv.listing, inv.sites, inv.entries, inv.locations, rules), "image_backlog")
    snapshots.write_table(lacking.withColumn("raw_on", F.to_json("raw_on")), out_root, "image_backlog", as_of)
    return lacking


def batch_history_job(
    spark: SparkSession, inv: Inventory, earlier: DataFrame, out_root: str, as_of: _dt.date = DEFAULT_AS_OF,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write the status history of every cloud batch as ``batch_history`` and
    return it."""
    found = settle(spark, "batch_history", lambda: history.batch_history(inv.listing, earlier, inv.sites, as_of, rules))
    snapshots.write_table(found, out_root, "batch_history", as_of)
    return found


def archive_cleanup_job(
    spark: SparkSession, inv: Inventory, checks: DataFrame, out_root: str, as_of: _dt.date = DEFAULT_AS_OF,
    rules: Rules = Rules(),
) -> DataFrame:
    """Write the batch copies that can be deleted as ``archive_cleanup`` and
    return them."""
    found = settle(spark, "archive_cleanup", lambda: cleanup.removable_copies(inv.entries, checks, inv.locations, rules))
    snapshots.write_table(found, out_root, "archive_cleanup", as_of)
    return found


def _write_result(df: DataFrame, out_root: str, name: str, as_of: _dt.date) -> DataFrame:
    """Compute ``df`` once, write it as a dated table and return its rows."""
    rows = materialize(df, name)
    snapshots.write_table(rows, out_root, name, as_of)
    return rows


def _step_done(spark: SparkSession, out_root: str, step: str, as_of: _dt.date) -> bool:
    return snapshots.find_snapshot(spark, out_root, f"_done/{step}", as_of) is not None


def _mark_done(spark: SparkSession, out_root: str, step: str, as_of: _dt.date) -> None:
    marker = spark.createDataFrame([(step, as_of.isoformat())], "step string, as_of string")
    snapshots.replace_snapshot(spark, out_root, f"_done/{step}", as_of, marker.write.json)


def scheduled_inventory_run(
    spark: SparkSession, inv: Inventory, out_root: str, as_of: _dt.date = DEFAULT_AS_OF, rules: Rules = Rules()
) -> DataFrame:
    """Cloud job, archive job, then report job for one ``as_of``.

    A run restarted after a stop resumes after its last finished step; every
    step replaces its own dated outputs, so a step interrupted midway is simply
    run again.  A date whose last step finished starts afresh and picks up
    changed input.  Returns the status rows as written.
    """
    steps = (
        ("cloud_inventory", lambda: cloud_inventory_job(spark, inv, out_root, as_of, rules)),
        ("archive_inventory", lambda: archive_inventory_job(spark, inv, out_root, as_of, rules)),
        ("daily_report", lambda: daily_report_job(spark, out_root, inv.versions, inv.locations, as_of)),
    )
    finished = _step_done(spark, out_root, steps[-1][0], as_of)
    for step, run in steps:
        if not finished and _step_done(spark, out_root, step, as_of):
            log.info("step %s already done for %s", step, as_of)
            continue
        run()
        _mark_done(spark, out_root, step, as_of)
    return snapshots.read_table(spark, out_root, "batch_status", as_of)
