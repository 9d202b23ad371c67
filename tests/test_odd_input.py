"""Odd but valid input, made up for the tests, through the registered paths:
lines without a path, names with line breaks, loose JSON and text in CSV."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from batchledger.functions.sidecar import format_type
from batchledger.operators.archive import folder_stats, top_level
from batchledger.plans import catalog
from batchledger.rules import Rules
from batchledger.sources import snapshots
from tests.conftest import tables_dir


@pytest.mark.parametrize("text,kind", [
    ('{"annotations": 1}', "new"), ("{'annotations': 1}", "unknown"), ('{"annotations": "a\tb"}', "unknown"),
    ('{"annotations": null, "a": {"b": [1]}}', "new"), ('{"a": 1, "a": 2}', "old"), ('{"a": 1} x', "unknown"),
])
def test_sidecars_must_be_strict_json(spark, text, kind):
    row = spark.createDataFrame([(text,)], "c string").select(format_type("c", F.lit("annotations")).alias("kind"))
    assert row.first().kind == kind


def test_batch_name_ends_with_its_date(spark):
    names = spark.createDataFrame([("MD_2023-07-04",), ("MD_2023-07-04\n",)], "name string")
    assert names.where(F.col("name").rlike(Rules().archive_batch_pattern)).count() == 1


def test_csv_keeps_text_unchanged(spark, tmp_path):
    lines = ["  odd line  ", 'say "this"', "two\nlines", "a,b", "back\\slash"]
    rows = spark.createDataFrame([(x,) for x in lines], "line string")
    day = dt.date(2025, 6, 30)
    snapshots.write_table(rows, str(tmp_path), "kept", day)
    assert sorted(r.line for r in snapshots.read_table(spark, str(tmp_path), "kept", day, rows.schema).collect()) == sorted(lines)


def test_a_folder_known_from_its_files_only_is_no_entry(spark):
    files = [("lts_a", "developed", "MD_2023-07-04/images/a.jpg", False, 1), ("lts_a", "developed", "MD_2023-07-04/a.txt", False, 1),
             ("lts_b", "developed", "MD_2023-07-04", True, 4096)]
    unique = spark.createDataFrame(files, "location string, stage string, rel_path string, is_dir boolean, size_bytes long")
    assert [r.location for r in top_level(folder_stats(unique)).collect()] == ["lts_b"]


def test_lines_without_a_path_stop_no_cloud_query(spark, tmp_path):
    source = tables_dir("sf0.001")
    for name in ("archive_entries", "sidecar_files", "archive_locations", "rig_versions", "sites"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{source}/{name}.parquet")
    listing = spark.read.parquet(f"{source}/object_listing.parquet")
    added = [(-1, "; Content Length: 5.00 B"), (-2, "/; Content Length: 5.00 B")]
    odd = spark.createDataFrame(added, "line_no long, line string").select(
        "line_no", F.lit("field-uploads").alias("container"), F.current_timestamp().alias("listed_at"), "line")
    listing.unionByName(odd).write.parquet(str(tmp_path / "object_listing.parquet"))
    got = catalog.cloud_upload_details(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, catalog.cloud_upload_details(spark, source).collect()))
