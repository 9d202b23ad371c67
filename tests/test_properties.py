"""Properties that hold on any inventory: the upload split is a partition,
status has one row per batch and never an unknown preprocessed state, and
results do not depend on partitioning or row order."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import functions as F

from batchledger.operators import cloud as C
from batchledger.plans import views
from batchledger.sources.tables import Inventory, load_inventory

AS_OF = _dt.date(2025, 6, 30)


def test_upload_batches_split_into_two_classes(spark, small_dir):
    stats = views.cloud_view(load_inventory(spark, small_dir)).stats
    uploaded = {r.batch for r in C.upload_batches(stats).collect()}
    pre = {r.batch for r in C.preprocessed_batches(stats).collect()}
    unpre = {r.batch for r in C.unpreprocessed_batches(stats).collect()}
    assert pre | unpre == uploaded and not pre & unpre


def test_status_rows(spark, small_dir):
    rows = views.status_from_inventory(load_inventory(spark, small_dir), AS_OF).collect()
    assert len({r.batch for r in rows}) == len(rows) > 0
    assert all(r.preprocessed is not None for r in rows)
    assert all(r.state == r.batch.split("_", 1)[0] and r.date == r.batch.split("_", 1)[1] for r in rows)


def test_status_ignores_partitioning_and_order(spark, small_dir):
    inv = load_inventory(spark, small_dir)
    base = sorted(map(tuple, views.status_from_inventory(inv, AS_OF).collect()))
    shuffled = Inventory(
        listing=inv.listing.repartition(5).orderBy(F.rand(3)),
        entries=inv.entries.repartition(7).orderBy(F.rand(5)),
        sidecars=inv.sidecars.repartition(3),
        locations=inv.locations, versions=inv.versions, sites=inv.sites,
    )
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = sorted(map(tuple, views.status_from_inventory(shuffled, AS_OF).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert other == base
