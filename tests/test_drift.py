"""Size drift, stale listings and the capture calendar on small made-up rows."""

from __future__ import annotations

import datetime as dt

from batchledger.operators import drift
from batchledger.operators.cloud import cloud_stage_totals, stale_listing_batches
from batchledger.operators.drift import archive_size_drift, copy_sizes
from batchledger.operators.summary import capture_calendar
from batchledger.sources.tables import ARCHIVE_CHECKS, LISTING_HISTORY, OBJECT_LISTING
from tests import builders as B


def test_size_drift(spark):
    day = dt.datetime(2025, 7, 1)
    name = "MD_2023-07-04"
    files = [
        ("lts_a", "uploads", f"{name}/a.jpg", 10), ("lts_b", "uploads", f"{name}/a.jpg", 11), ("lts_c", "uploads", f"{name}/a.jpg", None),
        ("lts_a", "uploads", f"{name}/edge.jpg", 128), ("lts_b", "uploads", f"{name}/edge.jpg", 129),
        ("lts_a", "uploads", f"{name}/mended.jpg", 3), ("lts_b", "uploads", f"{name}/mended.jpg", 9),
        ("lts_a", "uploads", "stray/a.jpg", 1), ("lts_b", "uploads", "stray/a.jpg", 2),
    ]
    checks = spark.createDataFrame([
        (1, "lts_a", "uploads", f"{name}/mended.jpg", 4, day), (2, "lts_a", "uploads", f"{name}/mended.jpg", 9, day + dt.timedelta(1)),
        (3, "lts_a", "uploads", f"{name}/mended.jpg", None, day + dt.timedelta(2)), (4, "lts_a", "uploads", f"{name}/gone.jpg", 5, day),
    ], ARCHIVE_CHECKS)
    # 0.12 KiB is 122.88 bytes and allows 5.12 bytes, so 128 agrees and 129 does not.
    listed = B.listing(spark, [("uploads", f"{name}/edge.jpg; Content Length: 0.12 KiB"), ("uploads", f"{name}/mended.jpg; Content Length: 9 B")])
    rows = archive_size_drift(B.entries(spark, files), checks, B.locations(spark), listed).collect()
    assert sorted((r.rel_path.split("/")[1], r.location, r.size_bytes, r.differs_from) for r in rows) == [
        ("a.jpg", "lts_a", 10, ["lts_b"]), ("a.jpg", "lts_b", 11, ["lts_a"]),
        ("edge.jpg", "lts_a", 128, ["lts_b"]), ("edge.jpg", "lts_b", 129, ["lts_a", "azure"]),
    ]


def test_tasks_by_file_grow_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(drift, "TASK_ROWS", 2)
    files = B.entries(spark, [("lts_a", "uploads", f"MD_2023-07-04/{n}.jpg", n) for n in range(100)])
    sizes = copy_sizes(files, spark.createDataFrame([], ARCHIVE_CHECKS))
    assert sizes.rdd.getNumPartitions() == files.count() // 2 and sizes.count() == 100


def test_a_copy_outside_batch_folders_is_not_compared(spark):
    path = "MD_2023-07-04/a.jpg"
    files = B.entries(spark, [("lts_a", "uploads", path, 1), ("lts_b", "uploads", path, 1), ("lts_c", "uploads", path, 2)])
    files = files.where("location != 'lts_c' or not is_dir")
    listed = B.listing(spark, [("uploads", f"{path}; Content Length: 1 B")])
    assert archive_size_drift(files, spark.createDataFrame([], ARCHIVE_CHECKS), B.locations(spark), listed).count() == 0


def test_stale_batches(spark):
    def line(batch, day, size="1 B"):
        return "field-uploads", dt.datetime(2025, 6, day, 23, 59, tzinfo=dt.timezone.utc), f"{batch}/a.jpg; Content Length: {size}"

    now = spark.createDataFrame([(1, *line("MD_2023-07-04", 22)), (2, *line("MD_2023-07-05", 23)), (3, *line("GA_2023-07-04", 1))], OBJECT_LISTING)
    earlier = spark.createDataFrame([
        (1, dt.date(2025, 6, 9), *line("MD_2023-07-04", 9)), (2, dt.date(2025, 6, 9), *line("NC_2023-7-4", 9)),
        (3, dt.date(2025, 6, 23), *line("NC_2023-7-4", 23, "none")),
    ], LISTING_HISTORY)
    rows = stale_listing_batches(now, earlier, B.sites(spark), dt.date(2025, 6, 30)).collect()
    assert sorted(map(tuple, rows)) == [
        ("uploads", "MD_2023-07-04", dt.date(2025, 6, 22), 8), ("uploads", "NC_2023-7-4", dt.date(2025, 6, 9), 21),
    ]


def test_capture_calendar(spark):
    flags = "batch string, upload_lts boolean, upload_azure boolean, developed_lts boolean, developed_azure boolean, cutouts_lts boolean, cutouts_azure boolean, processed boolean"
    status = spark.createDataFrame([
        ("NC_2024-5-7", True, True, False, True, None, None, True), ("NC_2024-05-07", True, False, True, False, None, None, None),
        ("MD_2023-02-30", None, None, None, None, None, None, False),
    ], flags)
    assert sorted(map(tuple, capture_calendar(status).collect())) == [("MD", "2023-02", 1, 0, 0, 0, 0), ("NC", "2024-05", 2, 2, 2, 1, 1)]


def test_a_file_listed_twice_counts_once(spark):
    rows = [("uploads", "MD_2023-07-04", "MD_2023-07-04/a.jpg", 100 * 2**30)] * 2
    files = spark.createDataFrame(rows, "stage string, batch string, path string, size_cb long")
    assert tuple(cloud_stage_totals(files).first()) == ("uploads", "MD_2023-07-04", 1, 1.0)
