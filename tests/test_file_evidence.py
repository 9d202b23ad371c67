"""Listing changes, archive verification, unexpected files and species on small
made-up rows."""

from __future__ import annotations

import datetime as dt
import json

from batchledger.operators.changes import failed_containers, last_listing, listing_changes
from batchledger.operators.cloud import unexpected_developed_files
from batchledger.operators.species import species_distribution
from batchledger.operators.verification import archive_verification
from batchledger.sources.listing import listing_clean, listing_rejects
from batchledger.sources.tables import ARCHIVE_CHECKS, LISTING_HISTORY
from tests import builders as B

BATCH = "MD_2023-07-04"
TODAY = dt.date(2025, 6, 30)


def history(spark, rows):
    return spark.createDataFrame(
        [(n, dt.date(2025, 6, day), B.CONTAINERS[stage], dt.datetime(2025, 6, day), line) for n, (day, stage, line) in enumerate(rows)],
        LISTING_HISTORY,
    )


def size(name, text):
    return f"{BATCH}/{name}; Content Length: {text}"


def test_changes_since_the_last_listing_that_worked(spark):
    now = B.listing(spark, [
        ("uploads", size("same", "1.00 KiB")), ("uploads", size("grown", "2 B")), ("uploads", size("new", "1 B")),
        ("uploads", size("same", "7 B")), ("cutouts", size("c", "1 B")), ("developed", "no listing today"),
        ("uploads", "GA_2023-07-04/x; Content Length: 1 B"),
    ])
    earlier = history(spark, [
        (16, "uploads", size("same", "1024 B")), (16, "uploads", size("grown", "1 B")), (16, "uploads", size("gone", "3 B")),
        (9, "uploads", size("older", "3 B")), (23, "uploads", "failed"), (16, "developed", size("images/d", "3 B")),
        (30, "uploads", size("today", "3 B")),
    ])
    held = B.entries(spark, [("lts_c", "uploads", f"{BATCH}/gone", 9), ("lts_a", "developed", f"{BATCH}/new", 1)], [("lts_a", "uploads", f"{BATCH}/new")])
    rows = listing_changes(now, earlier, B.sites(spark), held, TODAY).collect()
    assert sorted((r.stage, r.path.split("/")[1], r.change, r.old_size_bytes, r.new_size_bytes, r.archived) for r in rows) == [
        ("cutouts", "c", "added", None, 1, False), ("uploads", "gone", "removed", 3, None, True),
        ("uploads", "grown", "resized", 1, 2, False), ("uploads", "new", "added", None, 1, False),
    ]
    assert [tuple(r) for r in failed_containers(now).collect()] == [("field-developed-images", "developed")]


def test_only_the_last_listing_that_worked_is_parsed(spark):
    earlier = history(spark, [(9, "uploads", size("older", "3 B")), (16, "uploads", size("last", "3 B")), (23, "uploads", "failed")])
    last = last_listing(earlier, TODAY)
    assert [r.path for r in last.collect()] == [f"{BATCH}/last"]
    plan = last._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_intact_copies_may_be_spread(spark):
    listed = B.listing(spark, [
        ("uploads", size("a", "10 B")), ("uploads", size("b", "0.12 KiB")), ("cutouts", size("lost", "1 B")),
        ("cutouts", size("short", "9 B")), ("cutouts", size("unread", "9 B")), ("cutouts", size("mended", "9 B")),
    ])
    walked = B.entries(spark, [
        ("lts_a", "uploads", f"{BATCH}/a", 10), ("lts_b", "uploads", f"{BATCH}/a", 3), ("lts_b", "uploads", f"{BATCH}/b", 128),
        ("lts_a", "uploads", f"{BATCH}/lost", 1), ("lts_a", "cutouts", f"{BATCH}/short", 9), ("lts_a", "cutouts", f"{BATCH}/unread", None),
        ("lts_a", "cutouts", f"{BATCH}/mended", 1),
    ])
    checks = spark.createDataFrame([
        (n, "lts_a", "cutouts", f"{BATCH}/{name}", found, dt.datetime(2025, 7, 1))
        for n, (name, found) in enumerate([("short", 4), ("mended", 9)])
    ], ARCHIVE_CHECKS)
    rows = archive_verification(listed, B.sites(spark), walked, checks).collect()
    assert sorted((r.stage, r.batch, r.files, r.missing, r.damaged, r.releasable) for r in rows) == [
        ("cutouts", BATCH, 4, 1, 2, False), ("uploads", BATCH, 2, 0, 0, True),
    ]


def test_unexpected_files(spark):
    names = ["images/a.jpg", "images/sub/a.jpg", "images/a.JPG", "Images/b.jpg", "autosfm/a.csv", "autosfm/a.csv", "meta_masks/a.png",
        "meta_masks/semantic_masks/a.png", "images"]
    files = spark.createDataFrame([(f"/{BATCH}/{n}", BATCH, "MD", 2**30) for n in names], "path string, batch string, state string, size_bytes long")
    rows = sorted(map(tuple, unexpected_developed_files(files).collect()))
    assert rows == [("", "", 1, 1, 1.0), ("autosfm", ".csv", 1, 1, 1.0), ("images", ".JPG", 1, 1, 1.0), ("meta_masks", ".png", 1, 1, 1.0)]


def test_species_comes_from_the_first_copy_that_names_one(spark):
    def named(label):
        return json.dumps({"species": {"class_id": 1, "label": label}})

    rows = [
        ("lts_a", f"{BATCH}/1.json", None), ("lts_b", f"{BATCH}/1.json", named("oat")), ("lts_c", f"{BATCH}/1.json", named("rye")),
        ("lts_b", f"{BATCH}/2.json", named(7)), ("lts_b", f"{BATCH}/3.json", "﻿" + named("oat")),
        ("lts_b", f"{BATCH}/4.json", named("oat") + "x"), ("lts_b", f"{BATCH}/5.json", '{"species": "oat"}'),
        ("lts_b", "MD_2023-07-05/1.json", named("oat")), ("lts_b", "MD_2023-7-5/1.json", named("oat")), ("gone", f"{BATCH}/9.json", named("oat")),
    ]
    cards = B.sidecars(spark, [(location, "cutouts", rel, text) for location, rel, text in rows])
    found = species_distribution(cards, B.locations(spark)).collect()
    assert sorted(map(tuple, found)) == [("MD", "oat", 2, 2), ("MD", "unknown", 4, 1)]


def test_lines_of_any_white_space_are_blank(spark):
    lines = B.listing(spark, [("uploads", "  "), ("uploads", "INFO: 　"), ("uploads", "x")])
    assert [r.line for r in listing_clean(lines).collect()] == [r.line for r in listing_rejects(lines).collect()] == ["x"]
