"""The distributed walk of mounted folders and the sidecar read, checked
against a plain recursive listing of a small tree the test builds."""

from __future__ import annotations

import os
import tempfile

import pytest

from batchledger.plans import views
from batchledger.sources import walk
from batchledger.sources.tables import Inventory
from tests import builders as B


def _write(path: str, data: bytes = b"") -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


@pytest.fixture(scope="module")
def mounts():
    top = tempfile.mkdtemp(prefix="batchledger-mounts-")
    a = os.path.join(top, "lts_a")
    up = os.path.join(a, "field-upload")
    _write(os.path.join(up, "MD_2024-01-02", "top.ARW"), b"x" * 10)
    _write(os.path.join(up, "MD_2024-01-02", "cam1_p0", "a.ARW"), b"x" * 20)
    _write(os.path.join(up, "MD_2024-01-02", "cam1_p0", ".h.jpg"), b"x")
    _write(os.path.join(up, "MD_2024-01-02", "cam1_p0", "zero.jpg"))
    _write(os.path.join(up, "MD_2024-01-02", "cam1_p0", "deep", "e.ARW"), b"x" * 5)
    os.makedirs(os.path.join(up, "MD_2024-01-02", "cam2_p0"))
    os.makedirs(os.path.join(up, "NC_2024-01-03"))
    _write(os.path.join(up, "README.txt"), b"notes")
    dev = os.path.join(a, "field-developed-images", "MD_2024-01-02")
    _write(os.path.join(dev, "images", "a.jpg"), b"x" * 7)
    _write(os.path.join(dev, "metadata", "a.json"), b'{"annotations": []}')
    # A sidecar that is not valid text, made up for the test.
    _write(os.path.join(dev, "metadata", "b.json"), b"\xff\xfe\x00")
    os.makedirs(os.path.join(dev, "meta_masks", "semantic_masks"))
    b_root = os.path.join(top, "lts_b")
    os.makedirs(b_root)
    return top


def _expected(top: str) -> set[tuple]:
    rows = set()
    for location in ("lts_a", "lts_b", "lts_c"):
        for stage, folder in walk.STAGE_FOLDERS:
            root = os.path.join(top, location, folder)
            for dirpath, dirs, files in os.walk(root):
                for d in dirs:
                    rows.add((location, stage, os.path.relpath(os.path.join(dirpath, d), root), True, 4096))
                for f in files:
                    p = os.path.join(dirpath, f)
                    rows.add((location, stage, os.path.relpath(p, root), False, os.path.getsize(p)))
    return rows


def test_walk_matches_recursive_listing(spark, mounts):
    locations = spark.createDataFrame(
        [(n, i, os.path.join(mounts, n)) for i, n in enumerate(("lts_a", "lts_b", "lts_c"))],
        "location string, location_rank int, root string",
    )
    for depth in (1, 2, 3):
        entries = walk.tree_scan(walk.stage_roots(locations), split_depth=depth)
        got = {(r.location, r.stage, r.rel_path, r.is_dir, r.size_bytes) for r in entries.collect()}
        assert got == _expected(mounts)
        assert entries.count() == len(got)


def test_walked_tree_feeds_the_details(spark, mounts):
    locations = spark.createDataFrame(
        [(n, i, os.path.join(mounts, n)) for i, n in enumerate(("lts_a", "lts_b", "lts_c"))],
        "location string, location_rank int, root string",
    )
    entries = walk.tree_scan(walk.stage_roots(locations))
    jsons = entries.where(entries.rel_path.endswith(".json"))
    sidecars = walk.sidecar_scan(jsons)
    texts = {r.rel_path: r.content for r in sidecars.collect()}
    assert texts == {"MD_2024-01-02/metadata/a.json": '{"annotations": []}', "MD_2024-01-02/metadata/b.json": None}
    inv = Inventory(listing=B.listing(spark, []), entries=entries, sidecars=sidecars, locations=locations,
                    versions=B.versions(spark), sites=B.sites(spark))
    details = views.archive_view(inv).details()
    up = {r.batch: r for r in details["lts_uploads"].collect()}
    assert (up["MD_2024-01-02"].raw_count, up["MD_2024-01-02"].jpg_count) == (1, 2)
    assert (up["NC_2024-01-03"].raw_count, up["NC_2024-01-03"].totalSizeGiB) == (0, 0.0)
    dev = details["lts_developed"].collect()[0]
    assert (dev.images, dev.metadata, dev.UnProcessed, dev.FormatType) == (1, 2, False, "new")


def test_an_unreadable_folder_is_reported_and_the_rest_kept(tmp_path, monkeypatch):
    for name in ("closed/in.jpg", "open/a.jpg", "open/deep/b.jpg"):
        _write(str(tmp_path / name), b"x")
    scan = os.scandir

    def refuse(folder):
        if os.path.basename(folder) == "closed":
            raise PermissionError(13, "Permission denied")
        return scan(folder)

    monkeypatch.setattr(os, "scandir", refuse)
    found = {(os.path.relpath(path, tmp_path), size, error)
             for path, _, size, _, error in walk.folder_entries(str(tmp_path), recursive=True)}
    assert found == {("closed", 4096, None), ("closed", None, "Permission denied"), ("open", 4096, None),
                     ("open/a.jpg", 1, None), ("open/deep", 4096, None), ("open/deep/b.jpg", 1, None)}


def test_a_link_to_a_folder_above_it_ends(tmp_path):
    _write(str(tmp_path / "a" / "f.jpg"), b"x")
    os.symlink(tmp_path, tmp_path / "a" / "up")
    found = {os.path.relpath(path, tmp_path) for path, *_ in walk.folder_entries(str(tmp_path), recursive=True)}
    assert found == {"a", "a/f.jpg", "a/up"}


def test_mount_as_a_table(spark, mounts):
    spark.dataSource.register(walk.MountedArchive)
    read = lambda location: spark.read.format("mounted_archive").option("location", location).load(os.path.join(mounts, location))
    rows = {(r.location, r.stage, r.rel_path, r.is_dir, r.size_bytes) for r in read("lts_a").collect()}
    assert rows == _expected(mounts)
    assert read("lts_a").columns == walk.tree_scan(walk.stage_roots(B.locations(spark))).columns
    assert read("lts_b").count() == read("lts_c").count() == 0
