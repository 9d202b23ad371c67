"""Image backlog, batch history and archive cleanup on small made-up rows."""

from __future__ import annotations

import datetime as dt

from batchledger.operators.cleanup import removable_copies
from batchledger.operators.history import batch_history
from batchledger.operators.images import image_backlog
from batchledger.plans.jobs import image_backlog_job
from batchledger.sources.tables import ARCHIVE_CHECKS, LISTING_HISTORY, load_inventory
from tests import builders as B
from tests.conftest import tables_dir

BATCH = "MD_2023-07-04"
TODAY = dt.date(2025, 6, 30)


def listed(path):
    return f"{path}; Content Length: 1 B"


def test_stores_complete_each_other(spark):
    masks = "meta_masks/semantic_masks"
    cloud = B.listing(spark, [
        ("uploads", listed(f"{BATCH}/whole.ARW")), ("developed", listed(f"{BATCH}/{masks}/whole.png")),
        ("uploads", listed(f"{BATCH}/cam1/raw.raw")), ("uploads", listed(f"{BATCH}/cam1/raw.raw ")),
        ("developed", listed(f"{BATCH}/images/sub/lone.jpg")), ("developed", listed(f"{BATCH}/images/upper.JPG")),
        ("developed", listed(f"{BATCH}/images.jpg")), ("uploads", listed("GA_2023-07-04/a.arw")), ("uploads", listed(f"{BATCH}/a.jpg")),
    ])
    held = B.entries(spark, [
        ("lts_a", "developed", f"{BATCH}/images/whole.jpg", 1), ("lts_c", "developed", f"{BATCH}/metadata/whole.json", 1),
        ("lts_c", "uploads", f"{BATCH}/raw.Arw", 1), ("lts_a", "uploads", f"{BATCH}/raw.arw", None), ("lts_a", "uploads", "GA_2023-07-04/b.arw", 1),
        ("lts_b", "uploads", "old batches/c.arw", 1), ("gone", "uploads", f"{BATCH}/d.arw", 1), ("lts_b", "developed", f"{BATCH}/{masks}/raw.png", 1),
    ])
    rows = image_backlog(cloud, B.sites(spark), held, B.locations(spark)).collect()
    assert sorted(map(tuple, rows)) == [
        ("GA_2023-07-04", "b", ["lts_a"], False, False, False), (BATCH, "lone", [], True, False, False),
        (BATCH, "raw", ["lts_a", "lts_c", "azure"], False, False, True),
    ]


def earlier_listings(spark, rows):
    return spark.createDataFrame(
        [(n, dt.date(2025, 6, day), B.CONTAINERS[stage], dt.datetime(2025, 6, day), line) for n, (day, stage, line) in enumerate(rows)],
        LISTING_HISTORY,
    )


def test_history_bridges_failed_listings(spark):
    def up(name):
        return "uploads", listed(f"MD_2023-07-0{name}/a.arw")

    def dev(name, folder):
        return "developed", listed(f"MD_2023-07-0{name}/{folder}/a")

    # Uploads failed on the 16th; developed images first worked on the 16th.
    earlier = earlier_listings(spark, [
        (2, *up(1)), (2, *up(2)), (2, "developed", "no listing"), (9, *up(1)), (16, "uploads", "no listing"), (16, *dev(1, "images")),
        (23, *up(1)), (23, *up(2)), (23, *dev(1, "metadata")), (23, *dev(3, "other")), (30, *up(5)),
    ])
    now = B.listing(spark, [up(2), up(2), dev(1, "images")])
    rows = batch_history(now, earlier, B.sites(spark), TODAY).collect()
    june = {n: dt.date(2025, 6, n) for n in (2, 9, 16, 23, 30)}
    assert sorted((r.batch[-1], r.valid_from, r.status, r.valid_to) for r in rows) == [
        ("1", june[2], "unpreprocessed", june[16]), ("1", june[16], "unprocessed", june[23]), ("1", june[23], "processed", june[30]),
        ("1", june[30], "unprocessed", None), ("2", june[2], "unpreprocessed", june[9]), ("2", june[23], "unpreprocessed", None),
    ]


def test_history_of_an_empty_store(spark):
    assert batch_history(B.listing(spark, []), earlier_listings(spark, []), B.sites(spark), TODAY).collect() == []


def test_cleanup_leaves_one_copy_of_every_file(spark):
    def copy(location, batch, **sizes):
        return [(location, "uploads", f"MD_2023-07-0{batch}/{name}", size) for name, size in sizes.items()]

    held = B.entries(
        spark,
        # 1: equal copies on a and c inside a larger one on b.
        copy("lts_a", 1, x=2**30, y=5) + copy("lts_b", 1, x=2**30, y=5, z=1) + copy("lts_c", 1, x=2**30, y=5)
        # 2: equal copies. 3: sizes differ. 4: an unknown size equals nothing.
        + copy("lts_c", 2, x=1) + copy("lts_b", 2, x=1) + copy("lts_a", 3, x=1) + copy("lts_b", 3, x=2)
        + copy("lts_a", 4, x=None) + copy("lts_b", 4, x=None)
        # 5: together a and b hold what c holds. 6: a check found c short.
        + copy("lts_a", 5, x=1) + copy("lts_b", 5, y=1) + copy("lts_c", 5, x=1, y=1) + copy("lts_a", 6, x=9) + copy("lts_c", 6, x=9)
        + copy("lts_b", 7, x=1) + copy("gone", 7, x=1, y=1),
        [("lts_a", "uploads", "MD_2023-07-07"), ("lts_a", "uploads", "MD_2023-07-08"), ("lts_c", "uploads", "MD_2023-07-08")],
    )
    checks = spark.createDataFrame(
        [(1, "lts_c", "uploads", "MD_2023-07-06/x", 4, dt.datetime(2025, 7, 1))], ARCHIVE_CHECKS
    )
    rows = removable_copies(held.union(held), checks, B.locations(spark)).collect()
    assert sorted((r.batch[-1], r.location[-1], r.kept_on[-1], r.files, round(r.size_gib, 6)) for r in rows) == [
        ("1", "a", "b", 2, 1.0), ("1", "c", "b", 2, 1.0), ("2", "c", "b", 1, 0.0), ("5", "a", "c", 1, 0.0), ("5", "b", "c", 1, 0.0),
        ("7", "a", "b", 0, 0.0), ("8", "c", "a", 0, 0.0),
    ]


def test_backlog_is_written_under_its_date(spark, tmp_path):
    rows = image_backlog_job(spark, load_inventory(spark, tables_dir("sf0.001")), str(tmp_path), TODAY)
    written = spark.read.option("header", True).csv(str(tmp_path / "image_backlog" / "snapshot_date=2025-06-30"))
    assert written.columns == rows.columns and written.count() == rows.count() > 0
