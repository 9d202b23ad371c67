"""One small tree loaded once as cloud listing text and once as an archive
walk; the two stores follow different counting rules on purpose."""

from __future__ import annotations

import pytest

from batchledger.operators import archive as A
from batchledger.operators import cloud as C
from batchledger.plans import views
from batchledger.sources.archive import lts_batch_folders, lts_invalid_dirs, unique_entries
from batchledger.sources.tables import Inventory
from tests import builders as B

KIB = 1024
TREE = [
    ("uploads", "MD_2023-07-04/top.ARW", 1), ("uploads", "MD_2023-07-04/cam/a.ARW", 2),
    ("uploads", "MD_2023-07-04/cam/b.Arw", 4), ("uploads", "MD_2023-07-04/cam/c.RAW", 8),
    ("uploads", "MD_2023-07-04/cam/_d.JPG", 16), ("uploads", "MD_2023-07-04/cam/deep/e.ARW", 32),
    ("uploads", "NC_2023-07-05/a.raw", 1),
    ("developed", "MD_2023-07-04/images/a.jpg", 1), ("developed", "MD_2023-07-04/images/b.jpg", 2),
    ("developed", "MD_2023-07-04/images/c.JPG", 4), ("developed", "MD_2023-07-04/images/sub/d.jpg", 8),
    ("developed", "MD_2023-07-04/metadata/a.json", 1), ("developed", "MD_2023-07-04/metadata/z.json", 2),
    ("developed", "TX_2023-07-06/images/a.jpg", 0),
    ("cutouts", "MD_2023-07-04/a.jpg", 1), ("cutouts", "MD_2023-07-04/a.png", 2),
    ("cutouts", "MD_2023-07-04/a.json", 4), ("cutouts", "MD_2023-07-04/a_mask.png", 8),
    ("cutouts", "MD_2023-07-04/b_mask_old.png", 16), ("cutouts", "MD_2023-07-04/c.PNG", 32),
]


def kib(gib: float) -> float:
    return round(gib * 1024 * 1024, 6)


@pytest.fixture(scope="module")
def inv(spark):
    listing = B.listing(spark, [(s, f"{p}; Content Length: {k}.00 KiB") for s, p, k in TREE])
    entries = B.entries(spark, [("lts_a", s, p, k * KIB) for s, p, k in TREE])
    side = B.sidecars(spark, [("lts_a", s, p, "{}") for s, p, _ in TREE if p.endswith(".json")])
    return Inventory(listing=listing, entries=entries, sidecars=side, locations=B.locations(spark),
                     versions=B.versions(spark), sites=B.sites(spark))


@pytest.fixture(scope="module")
def details(inv):
    return {k: {r.batch: r for r in v.collect()} for k, v in views.all_details(inv).items()}


def test_uploads(details):
    az, lts = details["cloud_uploads"]["MD_2023-07-04"], details["lts_uploads"]["MD_2023-07-04"]
    assert (az.raw_count, az.jpg_count, kib(az.totalSizeGiB)) == (4, 1, 63)
    assert (lts.raw_count, lts.jpg_count, kib(lts.totalSizeGiB)) == (1, 1, 63)
    assert details["cloud_uploads"]["NC_2023-07-05"].raw_count == 1
    assert details["lts_uploads"]["NC_2023-07-05"].raw_count == 1
    assert not details["cloud_uploads"]["NC_2023-07-05"].IsPreprocessed
    assert not details["lts_uploads"]["NC_2023-07-05"].IsPreprocessed


def test_developed(details):
    az, lts = details["cloud_developed"]["MD_2023-07-04"], details["lts_developed"]["MD_2023-07-04"]
    assert (az.images, az.metadata, az.meta_masks) == (3, 2, 0)
    assert (lts.images, lts.metadata, lts.meta_masks) == (2, 2, 0)
    assert [kib(x) for x in (az.ImagesFolderSizeGiB, az.MetadataFolderSizeGiB, az.MetaMasksFolderSizeGiB)] == [11, 3, 0]
    assert [kib(x) for x in (lts.ImagesFolderSizeGiB, lts.MetadataFolderSizeGiB, lts.MetaMasksFolderSizeGiB)] == [15, 3, 0]
    assert az.UnProcessed is False and lts.UnProcessed is True
    assert lts.FormatType == "old"
    assert details["cloud_developed"]["TX_2023-07-06"].images == 1
    assert details["cloud_developed"]["TX_2023-07-06"].UnProcessed is True
    assert details["lts_developed"]["TX_2023-07-06"].UnProcessed is True


def test_cutouts(details):
    az, lts = details["cloud_cutouts"]["MD_2023-07-04"], details["lts_cutouts"]["MD_2023-07-04"]
    assert (az.jpg_count, az.png_count, az.json_count, az.mask_count) == (1, 3, 1, 1)
    assert (lts.jpg_count, lts.png_count, lts.json_count, lts.mask_count) == (1, 2, 1, 1)
    assert [kib(x) for x in (az.jpg_size_gib, az.png_size_gib, az.json_size_gib, az.mask_size_gib)] == [1, 50, 4, 8]
    assert [kib(x) for x in (lts.jpg_size_gib, lts.png_size_gib, lts.json_size_gib, lts.mask_size_gib)] == [1, 2, 4, 24]


def test_lifecycle(inv):
    stats = views.cloud_view(inv).stats
    totals = {r.lifecycle: (r.batch_count, round(r.size_tib * 1024**3, 6)) for r in C.lifecycle_totals(stats).collect()}
    assert totals == {"unpreprocessed": (1, 1), "preprocessed": (1, 63), "unprocessed": (1, 0), "processed": (1, 63)}
    classes = {(r.lifecycle, r.batch) for r in C.lifecycle_classes(stats).collect()}
    assert ("preprocessed", "MD_2023-07-04") in classes and ("processed", "MD_2023-07-04") in classes


def test_subfolder_size_and_missing_files(inv):
    view = views.archive_view(inv)
    sub = {r.batch: kib(r.subfolder_gib) for r in A.upload_subfolder_size(view.copies).collect()}
    assert sub["MD_2023-07-04"] == 62
    missing = {(r.kind, r.stem) for r in A.missing_developed_files(inv.entries).collect()}
    assert missing == {("missing_images", "z"), ("missing_metadata", "b")}
    crops = {(r.kind, r.stem) for r in A.missing_cutout_files(inv.entries).collect()}
    assert crops == {("missing_jpg", "b_mask_old"), ("missing_json", "b_mask_old"), ("missing_mask", "b_mask_old")}


def test_folder_sizes(inv):
    view = views.archive_view(inv)
    sizes = {(r.stage, r.rel_path): kib(r.size_gib) for r in A.folder_size(view.folders).collect()}
    assert sizes[("developed", "MD_2023-07-04/images")] == 15
    assert sizes[("developed", "MD_2023-07-04/images/sub")] == 8
    assert sizes[("uploads", "MD_2023-07-04")] == 63
    assert sizes[("uploads", "MD_2023-07-04/cam/deep")] == 32


def test_archive_batch_names(spark):
    names = ["MD_2023-07-04", "MD_2023-7-4", "MD_2023-02-30", "GA_2023-07-04", "MD-2024-04-11",
             "TX_2023-09-11_2", "md_2023-07-04", "old batches"]
    entries = B.entries(spark, [], dirs_only=[("lts_a", "uploads", n) for n in names])
    unique = unique_entries(entries)
    assert {r.batch for r in lts_batch_folders(unique).collect()} == {"MD_2023-07-04", "MD_2023-02-30", "GA_2023-07-04"}
    assert {r.name for r in lts_invalid_dirs(unique).collect()} == {
        "MD_2023-7-4", "MD-2024-04-11", "TX_2023-09-11_2", "md_2023-07-04", "old batches"}


def test_upload_scope_with_empty_subfolder(spark):
    # An empty camera folder switches the count to subfolder children only.
    entries = B.entries(spark, [("lts_a", "uploads", "MD_2024-01-02/top.ARW", 5)],
                        dirs_only=[("lts_a", "uploads", "MD_2024-01-02/cam1_p0")])
    unique = unique_entries(entries)
    folders = A.folder_stats(unique)
    copies = A.archive_copies(folders)
    rows = A.upload_count_scope(entries).collect()
    assert rows == []
    dev = A.developed_location(folders, B.locations(spark), copies)
    detail = A.lts_upload_details(copies, dev).collect()[0]
    assert (detail.raw_count, detail.jpg_count, detail.IsPreprocessed) == (0, 0, False)


@pytest.mark.parametrize("content,expected", [
    ('{"annotations": []}', "new"), ('{"annotations": null}', "new"), ("{}", "old"),
    ('{"x": {"annotations": 1}}', "old"), ("{bad", "unknown"), ("", "unknown"), (None, "unknown"),
    ("[1, 2]", "unknown"), ("﻿{\"annotations\": 1}", "unknown"),
    ('{"annotations": 1} {"b": 2}', "unknown"), ('{"annotations": 1}]', "unknown"),
    ('  {"annotations": {"x": [1, {"y": null}]}}\n', "new"), ('{"a": 1} trailing', "unknown"),
])
def test_sidecar_format(spark, content, expected):
    entries = B.entries(spark, [("lts_a", "developed", "MD_2024-01-02/metadata/a.json", 10),
                                ("lts_a", "developed", "MD_2024-01-02/metadata/b.json", 10)])
    side = B.sidecars(spark, [("lts_a", "developed", "MD_2024-01-02/metadata/a.json", content),
                              ("lts_a", "developed", "MD_2024-01-02/metadata/b.json", '{"annotations": 1}')])
    copies = A.archive_copies(A.folder_stats(unique_entries(entries)))
    got = A.copy_format_types(copies, side).collect()
    assert [r.format_type for r in got] == [expected]


def test_copy_without_sidecar_is_unknown(spark):
    entries = B.entries(spark, [("lts_a", "cutouts", "MD_2024-01-02/a.jpg", 10)])
    copies = A.archive_copies(A.folder_stats(unique_entries(entries)))
    side = B.sidecars(spark, [])
    assert [r.format_type for r in A.copy_format_types(copies, side).collect()] == ["unknown"]


def test_files_are_not_shuffled_by_mount(spark):
    """The mounts here have no known size, so the planner would not broadcast them."""
    entries = B.entries(spark, [("lts_a", "uploads", "MD_2023-07-04/a.ARW", 1), ("gone", "uploads", "MD_2023-07-04/b.ARW", 1)])
    unique = unique_entries(entries, B.locations(spark))
    assert {r.location for r in unique.collect()} == {"lts_a"}
    assert "SortMergeJoin" not in unique._jdf.queryExecution().executedPlan().toString()
