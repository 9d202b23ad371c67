"""Input tables with declared schemas.

The inventory is read from six tables: the listing text of the cloud store,
the walk of the archive mounts, the JSON sidecars read from the archive, and
three small dimensions (archive mounts, rig versions, sites).  Schemas are
declared, never inferred.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

OBJECT_LISTING = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("container", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ARCHIVE_ENTRIES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

SIDECAR_FILES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("content_bytes", T.LongType()),
])

ARCHIVE_LOCATIONS = T.StructType([
    T.StructField("location", T.StringType()),
    T.StructField("location_rank", T.IntegerType()),
    T.StructField("root", T.StringType()),
])

RIG_VERSIONS = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("version_rank", T.IntegerType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
])

SITES = T.StructType([
    T.StructField("state", T.StringType()),
    T.StructField("site_name", T.StringType()),
    T.StructField("on_site_list", T.BooleanType()),
])

LISTING_HISTORY = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("container", T.StringType()),
    T.StructField("listed_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

ARCHIVE_CHECKS = T.StructType([
    T.StructField("check_id", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("stage", T.StringType()),
    T.StructField("rel_path", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("checked_at", T.TimestampType()),
])

SCHEMAS = {
    "object_listing": OBJECT_LISTING,
    "archive_entries": ARCHIVE_ENTRIES,
    "sidecar_files": SIDECAR_FILES,
    "archive_locations": ARCHIVE_LOCATIONS,
    "rig_versions": RIG_VERSIONS,
    "sites": SITES,
    "listing_history": LISTING_HISTORY,
    "archive_checks": ARCHIVE_CHECKS,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table ``<data_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(os.path.join(data_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class Inventory:
    """The six input tables of one inventory run."""

    listing: DataFrame
    entries: DataFrame
    sidecars: DataFrame
    locations: DataFrame
    versions: DataFrame
    sites: DataFrame


def load_inventory(spark: SparkSession, data_dir: str) -> Inventory:
    """Lazily read every input table of ``data_dir``."""
    return Inventory(
        listing=read_table(spark, data_dir, "object_listing"),
        entries=read_table(spark, data_dir, "archive_entries"),
        sidecars=read_table(spark, data_dir, "sidecar_files"),
        locations=read_table(spark, data_dir, "archive_locations"),
        versions=read_table(spark, data_dir, "rig_versions"),
        sites=read_table(spark, data_dir, "sites"),
    )
