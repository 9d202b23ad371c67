"""Dated outputs: tables, manifests and report text round-trip, a same-date
rewrite replaces only that date, and a missing table stops the report."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from batchledger import schemas
from batchledger.operators import cloud as C
from batchledger.plans import jobs, views
from batchledger.sources import snapshots
from batchledger.sources.tables import load_inventory
from tests.builders import from_csv

DAY1, DAY2 = _dt.date(2025, 6, 29), _dt.date(2025, 6, 30)
CUTOUTS = """path,batch,jpg_count,png_count,json_count,mask_count,jpg_size_gib,png_size_gib,json_size_gib,mask_size_gib
azure,MD_2024-06-01,5,5,5,5,1.5,1,1,0.25
azure,NC_2022-03-04,2,,2,2,1,1,1,1"""


@pytest.fixture()
def root():
    return tempfile.mkdtemp(prefix="batchledger-out-")


def test_table_round_trip_and_same_date_rewrite(spark, root):
    df = from_csv(spark, CUTOUTS, schemas.CLOUD_CUTOUTS)
    snapshots.write_table(df, root, "cloud_cutouts", DAY1)
    snapshots.write_table(df, root, "cloud_cutouts", DAY2)
    back = snapshots.read_table(spark, root, "cloud_cutouts", DAY2)
    assert back.schema == schemas.CLOUD_CUTOUTS
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    snapshots.write_table(df.limit(1), root, "cloud_cutouts", DAY2)
    assert snapshots.read_table(spark, root, "cloud_cutouts", DAY2).count() == 1
    assert snapshots.read_table(spark, root, "cloud_cutouts", DAY1).count() == 2


def plain_rows(spark, root, name):
    """What any Spark reader finds: (batch, date) of every row, sorted."""
    table = spark.read.csv(os.path.join(root, name), header=True)
    return sorted((r.batch, r.snapshot_date) for r in table.collect())


def test_plain_readers_see_one_version_of_each_date(spark, root):
    df = from_csv(spark, CUTOUTS, schemas.CLOUD_CUTOUTS)
    for day in (DAY1, DAY2, DAY2):
        folder = snapshots.write_table(df, root, "cloud_cutouts", day)
    assert spark.read.csv(folder, header=True).count() == 2
    assert plain_rows(spark, root, "cloud_cutouts") == [(b, d) for b in ("MD_2024-06-01", "NC_2022-03-04") for d in (DAY1, DAY2)]
    assert len(os.listdir(os.path.join(root, "cloud_cutouts", "_replaced"))) == 1


def test_stopped_write_leaves_the_old_rows(spark, root):
    df = from_csv(spark, CUTOUTS, schemas.CLOUD_CUTOUTS)
    snapshots.write_table(df, root, "cloud_cutouts", DAY1)
    failing = df.withColumn("path", F.when(F.col("batch") > "N", F.raise_error(F.lit("stopped"))).otherwise("azure"))
    with pytest.raises(Exception, match="stopped"):
        snapshots.write_table(failing, root, "cloud_cutouts", DAY1)
    assert [b for b, _ in plain_rows(spark, root, "cloud_cutouts")] == ["MD_2024-06-01", "NC_2022-03-04"]
    assert snapshots.read_table(spark, root, "cloud_cutouts", DAY1).count() == 2


def test_stop_between_the_renames_is_mended(spark, root, monkeypatch):
    df = from_csv(spark, CUTOUTS, schemas.CLOUD_CUTOUTS)
    snapshots.write_table(df, root, "cloud_cutouts", DAY1)
    rename = snapshots._rename

    def stop_at_second(session, source, target):
        if "_staged" in source:
            raise KeyboardInterrupt
        rename(session, source, target)

    monkeypatch.setattr(snapshots, "_rename", stop_at_second)
    with pytest.raises(KeyboardInterrupt):
        snapshots.write_table(df.limit(1), root, "cloud_cutouts", DAY1)
    monkeypatch.undo()
    assert snapshots.read_table(spark, root, "cloud_cutouts", DAY1).count() == 1
    snapshots.write_table(df, root, "cloud_cutouts", DAY1)
    assert len(plain_rows(spark, root, "cloud_cutouts")) == 2


def test_read_ignores_leading_index_column(spark, root):
    path = snapshots.snapshot_path(root, "cloud_cutouts", DAY1)
    os.makedirs(path)
    with open(os.path.join(path, "part-0.csv"), "w") as fh:
        fh.write(",path,batch,jpg_count,png_count,json_count,mask_count,jpg_size_gib,png_size_gib,json_size_gib,mask_size_gib\n")
        fh.write("0,azure,MD_2024-06-01,5,5,5,5,1.5,1.0,1.0,0.25\n")
    row = snapshots.read_table(spark, root, "cloud_cutouts", DAY1).collect()[0]
    assert (row.batch, row.jpg_count, row.mask_size_gib) == ("MD_2024-06-01", 5, 0.25)


def test_missing_snapshot_fails(spark, root):
    df = from_csv(spark, CUTOUTS, schemas.CLOUD_CUTOUTS)
    snapshots.write_table(df, root, "cloud_cutouts", DAY1)
    with pytest.raises(snapshots.SnapshotMissing):
        snapshots.select_snapshot(spark, root, DAY2, ("cloud_cutouts",))
    with pytest.raises(snapshots.SnapshotMissing):
        snapshots.select_snapshot(spark, root, DAY1, ("cloud_cutouts", "lts_cutouts"))


def test_report_text_round_trip(spark, root):
    # Lines made up for the test, with non-ASCII text.
    lines = spark.createDataFrame([(i, f"line {i} – größe ✓") for i in range(12)], "position int, line string")
    snapshots.write_lines(lines.orderBy(F.rand(7)), root, "report", DAY1)
    back = snapshots.read_lines(spark, root, "report", DAY1).collect()
    assert [(r.position, r.line) for r in back] == [(i, f"line {i} – größe ✓") for i in range(12)]
    snapshots.write_lines(lines.limit(2), root, "report", DAY1)
    assert snapshots.read_lines(spark, root, "report", DAY1).count() == 2


def test_manifest_round_trip(spark, small_dir, root):
    inv = load_inventory(spark, small_dir)
    cv = views.cloud_view(inv)
    written = snapshots.write_manifests(jobs.manifest_entries(cv.files, cv.stats, C.Rules()), root, DAY1)
    back = {(r.lifecycle, r.batch): r[2:] for r in snapshots.read_manifests(spark, root, DAY1).collect()}
    stages = {"unpreprocessed": "uploads", "preprocessed": "uploads", "unprocessed": "developed", "processed": "developed"}
    whole = {(r.stage, r.batch): r for r in C.batch_manifest(cv.files).collect()}
    classes = [tuple(r) for r in C.lifecycle_classes(cv.stats).collect()]
    assert set(back) == set(classes)
    for lifecycle, batch in classes:
        r = whole[stages[lifecycle], batch]
        assert back[lifecycle, batch] == (r.files, r.has_processed_folders, r.total_size_gib, r.file_count)
    assert set(os.listdir(written)) >= {"lifecycle=preprocessed", "lifecycle=processed"}


def test_manifest_of_odd_names(spark, root):
    """Names and repeats made up for the test."""
    names = ['a"b.jpg', "a\nb.jpg", "é.jpg", "é.jpg", "}.jpg"]
    files = spark.createDataFrame([("processed", "MD_2024-06-01", (n, 0.5), ("MD_2024-06-01", True, 2.5, 5)) for n in names],
        "lifecycle string, batch string, entry struct<name:string,size_gib:double>, "
        "totals struct<batch:string,has_processed_folders:boolean,total_size_gib:double,file_count:bigint>")
    snapshots.write_manifests(files, root, DAY1)
    (row,) = snapshots.read_manifests(spark, root, DAY1).collect()
    assert [f.name for f in row.files] == sorted(names) and row.file_count == 5


def test_report_job_fails_without_its_tables(spark, small_dir, root):
    inv = load_inventory(spark, small_dir)
    jobs.cloud_inventory_job(spark, inv, root, DAY1)
    with pytest.raises(snapshots.SnapshotMissing):
        jobs.daily_report_job(spark, root, inv.versions, inv.locations, DAY1)
    assert not os.path.exists(os.path.join(root, "batch_status"))


def test_scheduled_run_resumes(spark, small_dir, root):
    inv = load_inventory(spark, small_dir)
    jobs.cloud_inventory_job(spark, inv, root, DAY2)
    # Collected at once: the second run replaces the files behind it.
    first = sorted(map(tuple, jobs.scheduled_inventory_run(spark, inv, root, DAY2).collect()))
    again = sorted(map(tuple, jobs.scheduled_inventory_run(spark, inv, root, DAY2).collect()))
    direct = views.status_from_inventory(inv, DAY2)
    assert first == again == sorted(map(tuple, snapshots.read_table(spark, root, "batch_status", DAY2).collect()))
    assert {row[0] for row in first} == {r.batch for r in direct.collect()}
