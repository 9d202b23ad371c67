"""Intermediate views shared by many queries of one run.

The file-level inputs are reduced once to small tables: per (stage, batch)
statistics of the cloud listing, per folder statistics of the archive walk,
per batch copy statistics and copy format types derived from those.  These
reduced tables have several consumers (three detail tables, lifecycle
classes, reconciliation), so each is written once to the shared work folder
and read back (:func:`batchledger.session.materialize`): the file-level scans
and shuffles run once, lineage is cut, and the joins above them are planned
from real sizes.  Their size grows with the number of batches and folders,
not of files.
"""

from __future__ import annotations

import datetime as _dt
import functools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame

from batchledger.operators import archive, cloud, reconcile, status
from batchledger.rules import Rules
from batchledger.session import materialize
from batchledger.sources.archive import unique_entries
from batchledger.sources.listing import parsed_files
from batchledger.sources.tables import Inventory


class CloudView:
    """Cloud files that reach the details, and their per-(stage, batch)
    statistics, written once on first use."""

    def __init__(
        self, files: DataFrame, stats: DataFrame | None = None, rules: Rules = Rules(),
        parsed: DataFrame | None = None, sites: DataFrame | None = None,
    ):
        self.files = files
        self._stats = stats
        self.rules = rules
        self._parsed = parsed
        self._sites = sites

    @functools.cached_property
    def stats(self) -> DataFrame:
        if self._stats is not None:
            return self._stats
        if self._parsed is not None and self._sites is not None:
            reduced = cloud.cloud_batch_stats_from_parsed(self._parsed, self._sites, self.rules)
        else:
            reduced = cloud.cloud_batch_stats(self.files, self.rules)
        return materialize(reduced, "cloud_batch_stats")

    def details(self) -> dict[str, DataFrame]:
        return {
            "cloud_uploads": cloud.cloud_upload_details(self.stats),
            "cloud_developed": cloud.cloud_developed_details(self.stats),
            "cloud_cutouts": cloud.cloud_cutout_details(self.stats),
        }


def cloud_view(inv: Inventory, rules: Rules = Rules()) -> CloudView:
    return CloudView(
        cloud.cloud_files(inv.listing, inv.sites, rules), rules=rules,
        parsed=parsed_files(inv.listing, rules), sites=inv.sites,
    )


class ArchiveView:
    """Unique archive entries, then per-folder statistics, per-copy statistics
    and copy format types, each written once on first use, so a query pays
    only for the reduced tables it reads."""

    def __init__(
        self, inv: Inventory, rules: Rules = Rules(), unique: DataFrame | None = None,
        folders: DataFrame | None = None,
    ):
        self.inv = inv
        self.rules = rules
        self.locations = inv.locations
        self.unique = unique if unique is not None else unique_entries(inv.entries, inv.locations)
        self._folders = folders

    @functools.cached_property
    def folders(self) -> DataFrame:
        if self._folders is not None:
            return self._folders
        return materialize(archive.folder_stats(self.unique), "archive_folders")

    @functools.cached_property
    def copies(self) -> DataFrame:
        return materialize(archive.archive_copies(self.folders, self.rules), "archive_copies")

    @functools.cached_property
    def formats(self) -> DataFrame:
        return materialize(archive.copy_format_types(self.copies, self.inv.sidecars, self.rules), "copy_format_types")

    def developed_location(self) -> DataFrame:
        return archive.developed_location(self.folders, self.locations, self.copies)

    def details(self) -> dict[str, DataFrame]:
        return {
            "lts_uploads": archive.lts_upload_details(self.copies, self.developed_location()),
            "lts_developed": archive.lts_developed_details(self.copies, self.formats),
            "lts_cutouts": archive.lts_cutout_details(self.copies, self.formats),
        }


def archive_view(
    inv: Inventory, rules: Rules = Rules(), unique: DataFrame | None = None, folders: DataFrame | None = None
) -> ArchiveView:
    return ArchiveView(inv, rules, unique=unique, folders=folders)


@dataclass(frozen=True)
class Reconciled:
    """Joined (before removal of empty archive batches) and reconciled stages."""

    uploads_joined: DataFrame
    developed_joined: DataFrame
    cutouts_joined: DataFrame
    uploads: DataFrame
    developed: DataFrame
    cutouts: DataFrame


def reconciled(details: dict[str, DataFrame], locations: DataFrame) -> Reconciled:
    uj = reconcile.joined_uploads(details["lts_uploads"], details["cloud_uploads"])
    dj = reconcile.joined_developed(details["lts_developed"], details["cloud_developed"], locations)
    cj = reconcile.joined_cutouts(details["lts_cutouts"], details["cloud_cutouts"])
    return Reconciled(
        uploads_joined=uj,
        developed_joined=dj,
        cutouts_joined=cj,
        uploads=reconcile.without_empty_uploads(uj),
        developed=reconcile.without_empty_developed(dj),
        cutouts=reconcile.without_empty_cutouts(cj),
    )


def all_details(inv: Inventory, rules: Rules = Rules()) -> dict[str, DataFrame]:
    """The six detail tables computed straight from the inputs.

    The cloud and archive reductions are independent Spark jobs; they are
    submitted from two threads so that their stages share the cluster instead
    of running one after the other.
    """
    cloud_side, archive_side = cloud_view(inv, rules), archive_view(inv, rules)
    with ThreadPoolExecutor(max_workers=2) as pool:
        done = [pool.submit(lambda: cloud_side.stats), pool.submit(lambda: archive_side.formats)]
        for future in done:
            future.result()
    return {**cloud_side.details(), **archive_side.details()}


def status_of(rec: Reconciled, versions: DataFrame, as_of: _dt.date) -> DataFrame:
    calendar = status.version_calendar(versions, as_of)
    return status.batch_status(rec.uploads, rec.developed, rec.cutouts, calendar)


def status_from_inventory(inv: Inventory, as_of: _dt.date, rules: Rules = Rules()) -> DataFrame:
    """The batch status table computed straight from the six input tables."""
    return status_of(reconciled(all_details(inv, rules), inv.locations), inv.versions, as_of)
