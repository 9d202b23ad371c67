"""Session helpers: recommended settings and the shared work folder.

Operators leave broadcasts to the planner, but for constant tables of a few
rows.  Small dimension tables (mounts, sites, rig
versions) and batch-level rollups are broadcast by the planner only when
their estimated or, with adaptive execution, measured size is below
``spark.sql.autoBroadcastJoinThreshold``; above it the same joins run as
shuffled sort-merge joins.  The size check is therefore Spark's own and costs
no extra job.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for.  Adaptive execution coalesces small
# shuffles, splits skewed join partitions (one batch may hold a large share of
# all files) and turns joins into broadcasts only when the measured side is
# small.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(10 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    # Generated methods above 8,000 bytecodes are never JIT-compiled by the
    # JVM; past this size a fused stage is split into smaller compiled pieces.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.ui.enabled": "false",
}

# Folders that the running :func:`settle` call has to remove.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def build_session(master: str | None = None, app_name: str = "batchledger", **conf: str) -> SparkSession:
    """Create or fetch a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a fresh folder of its own, so that single-machine
    runs and tests work; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    local = tempfile.mkdtemp(prefix="batchledger-ckpt-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared work folder for one run."""
    return os.path.join(checkpoint_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a reduced table once to a new folder in the shared work folder
    and read it back.

    Used for batch- and folder-level tables that several parts of a plan
    read.  The work that produced them runs once, their lineage is cut (a lost
    executor costs a re-read, not a rescan of the file-level inputs), the
    planner sees their real size when it chooses between broadcast and
    shuffled joins, and the plans built on them stay small.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    if (written := _written.get()) is not None:
        written.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def settle(spark: SparkSession, name: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Write the table that ``build`` returns, then remove the tables that
    :func:`materialize` wrote on the way to it, also when the work fails.

    Only folders written inside this call, in its own thread, are removed.
    """
    inner: list[str] = []
    try:
        outer = _written.set(inner)
        try:
            result = build()
        finally:
            _written.reset(outer)
        return materialize(result, name)
    finally:
        for path in inner:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
