"""Reports, written outputs, the scheduled run and the stream over one small
inventory made up for the tests, with results worked out by hand."""

from __future__ import annotations

import dataclasses
import datetime as dt

import pytest

from batchledger.plans import catalog, jobs
from batchledger.sources.tables import load_inventory
from batchledger.streaming import listing_rollup
from tests import builders as B
from tests.test_tree import KIB, TREE

DAY = dt.date(2025, 6, 30)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("inventory")
    content = {
        "object_listing": B.listing(spark, [(s, f"{p}; Content Length: {k}.00 KiB") for s, p, k in TREE]),
        "archive_entries": B.entries(spark, [("lts_a", s, p, k * KIB) for s, p, k in TREE]),
        "sidecar_files": B.sidecars(spark, [("lts_a", s, p, "{}") for s, p, _ in TREE if p.endswith(".json")]),
        "archive_locations": B.locations(spark), "rig_versions": B.versions(spark), "sites": B.sites(spark),
    }
    for name, rows in content.items():
        rows.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_lifecycle_lines(spark, tables):
    rows = catalog.lifecycle_report(spark, tables).orderBy("position").collect()
    words = [r.line.split() for r in rows]
    assert [(w[1], w[2]) for w in words] == [("1", "unpreprocessed"), ("1", "preprocessed"), ("1", "unprocessed"), ("1", "processed")]
    assert [round(float(w[-2]) * 1024 ** 3) for w in words] == [1, 63, 0, 63]


def test_report_texts(spark, tables):
    summary = [r.line for r in catalog.summary_report(spark, tables).orderBy("position").collect()]
    assert summary == ["Storage summary for 2025-06-30", "Uploads: 0.00 TiB", "Developed: 0.00 TiB", "Cutouts: 0.00 TiB"]
    action = [r.line for r in catalog.actionable_report(spark, tables).orderBy("position").collect()]
    assert action[:2] == ["Inventory actions for 2025-06-30", "Batches not yet preprocessed: 1"]
    assert [r.line for r in catalog.report_text_write(spark, tables).orderBy("position").collect()] == action


def test_written_details_and_manifests(spark, tables):
    written = sorted(map(str, catalog.snapshot_write(spark, tables).collect()))
    assert written == sorted(map(str, catalog.snapshot_read(spark, tables).collect()))
    assert len(written) == 10  # two upload and developed batches and one of cutouts, in either store
    manifests = {(r.lifecycle, r.batch): r.file_count for r in catalog.manifest_jsonl(spark, tables).collect()}
    assert manifests == {("unpreprocessed", "NC_2023-07-05"): 1, ("preprocessed", "MD_2023-07-04"): 6,
                         ("unprocessed", "TX_2023-07-06"): 1, ("processed", "MD_2023-07-04"): 6}


def test_a_stopped_run_resumes_and_a_finished_date_starts_afresh(spark, tables, tmp_path, monkeypatch):
    inv, out = load_inventory(spark, tables), str(tmp_path)
    ran = []
    cloud_job, archive_job = jobs.cloud_inventory_job, jobs.archive_inventory_job

    def stop(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(jobs, "cloud_inventory_job", lambda *given: (ran.append("cloud"), cloud_job(*given)))
    monkeypatch.setattr(jobs, "archive_inventory_job", stop)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.scheduled_inventory_run(spark, inv, out, DAY)
    monkeypatch.setattr(jobs, "archive_inventory_job", archive_job)
    resumed = jobs.scheduled_inventory_run(spark, inv, out, DAY).collect()
    assert ran == ["cloud"]
    assert sorted(map(str, resumed)) == sorted(map(str, catalog.scheduled_inventory_run(spark, tables).collect()))

    ran.clear()
    more = B.listing(spark, [("uploads", "TX_2024-02-03/new.ARW; Content Length: 1.00 KiB")])
    inv = dataclasses.replace(inv, listing=inv.listing.unionByName(more))
    again = {r.batch for r in jobs.scheduled_inventory_run(spark, inv, out, DAY).collect()}
    assert ran == ["cloud"] and again == {r.batch for r in resumed} | {"TX_2024-02-03"}


def test_stream_counts_lines_once_across_a_restart(spark, tables, tmp_path):
    inv = load_inventory(spark, tables)
    landing, checkpoint, output = (str(tmp_path / name) for name in ("landing", "checkpoint", "rollup"))
    for arrived in (inv.listing.where("line_no % 2 = 0"), inv.listing):
        arrived.write.mode("append").parquet(landing)
        listing_rollup.start_listing_rollup(spark, landing, inv.sites, checkpoint, output).awaitTermination()
    got = {(r.stage, r.batch): (r.file_count, round(r.size_gib * 1024 ** 2))
           for r in listing_rollup.read_rollup(spark, output).collect()}
    assert got[("uploads", "NC_2023-07-05")] == (1, 1)
    assert got[("cutouts", "MD_2023-07-04")] == (6, 63)
    assert len(got) == 5
