"""Declared schemas of the detail, audit and status tables, in output order."""

from __future__ import annotations

from pyspark.sql import types as T


def _schema(spec: str) -> T.StructType:
    fields = []
    for item in _split_top_level(spec):
        name, dtype = item.strip().split(" ", 1)
        fields.append(T.StructField(name, _type(dtype.strip())))
    return T.StructType(fields)


def _split_top_level(spec: str) -> list[str]:
    parts, depth, start = [], 0, 0
    for i, ch in enumerate(spec):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            parts.append(spec[start:i])
            start = i + 1
    parts.append(spec[start:])
    return parts


_SIMPLE = {
    "string": T.StringType(),
    "bigint": T.LongType(),
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
}


def _type(text: str) -> T.DataType:
    if text in _SIMPLE:
        return _SIMPLE[text]
    if text.startswith("array<") and text.endswith(">"):
        return T.ArrayType(_type(text[6:-1]))
    if text.startswith("struct<") and text.endswith(">"):
        return T.StructType([
            T.StructField(n, _type(t)) for n, t in (f.split(":", 1) for f in _split_top_level(text[7:-1]))
        ])
    raise ValueError(f"unsupported type {text}")


CLOUD_UPLOADS = _schema(
    "path string, batch string, raw_count bigint, jpg_count bigint, totalSizeGiB double, IsPreprocessed boolean"
)
CLOUD_DEVELOPED = _schema(
    "path string, batch string, images bigint, metadata bigint, meta_masks bigint, ImagesFolderSizeGiB double, "
    "MetadataFolderSizeGiB double, MetaMasksFolderSizeGiB double, UnProcessed boolean"
)
CLOUD_CUTOUTS = _schema(
    "path string, batch string, jpg_count bigint, png_count bigint, json_count bigint, mask_count bigint, "
    "jpg_size_gib double, png_size_gib double, json_size_gib double, mask_size_gib double"
)
LTS_UPLOADS = _schema(
    "path string, batch string, raw_count bigint, jpg_count bigint, developed_lts_loc string, "
    "totalSizeGiB double, IsPreprocessed boolean"
)
LTS_DEVELOPED = _schema(
    "path string, batch string, images bigint, metadata bigint, meta_masks bigint, HasMatching boolean, "
    "UnProcessed boolean, FormatType string, ImagesFolderSizeGiB double, MetadataFolderSizeGiB double, "
    "MetaMasksFolderSizeGiB double"
)
LTS_CUTOUTS = _schema(
    "path string, batch string, jpg_count bigint, png_count bigint, json_count bigint, mask_count bigint, "
    "HasMatching boolean, FormatType string, jpg_size_gib double, png_size_gib double, json_size_gib double, "
    "mask_size_gib double"
)
BATCH_STATUS = _schema(
    "batch string, developed_lts boolean, developed_azure boolean, preprocessed boolean, processed boolean, "
    "state string, date string, developed_jpgs bigint, upload_raws bigint, upload_lts boolean, "
    "upload_azure boolean, cutouts_lts boolean, cutouts_azure boolean, bbot_version string"
)
MANIFEST = _schema(
    "batch string, files array<struct<name:string,size_gib:double>>, has_processed_folders boolean, "
    "total_size_gib double, file_count bigint"
)

# Names of the six detail tables a report run needs, with their schemas.
DETAIL_TABLES = {
    "cloud_uploads": CLOUD_UPLOADS,
    "cloud_developed": CLOUD_DEVELOPED,
    "cloud_cutouts": CLOUD_CUTOUTS,
    "lts_uploads": LTS_UPLOADS,
    "lts_developed": LTS_DEVELOPED,
    "lts_cutouts": LTS_CUTOUTS,
}

# Every table written under a snapshot date, with its schema.
SNAPSHOT_TABLES = {
    **DETAIL_TABLES,
    "developed_duplicates": LTS_DEVELOPED,
    "batch_status": BATCH_STATUS,
}
