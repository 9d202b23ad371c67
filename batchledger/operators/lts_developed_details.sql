-- uses: _entries, lts_batch_filter, lts_unprocessed_flag, format_type
WITH files AS (
  SELECT location, rel_path, parent, name, coalesce(size_bytes, 0) AS bytes
  FROM _entries WHERE stage = 'developed' AND NOT is_dir
), per_copy AS (
  SELECT b.location, b.batch,
         count(*) FILTER (WHERE f.parent = b.batch || '/images' AND f.name LIKE '%.jpg') AS images,
         count(*) FILTER (WHERE f.parent = b.batch || '/metadata' AND f.name LIKE '%.json') AS metadata,
         count(*) FILTER (WHERE f.parent = b.batch || '/meta_masks/semantic_masks' AND f.name LIKE '%.png') AS meta_masks,
         sum(f.bytes) FILTER (WHERE starts_with(f.rel_path, b.batch || '/images/')) AS images_bytes,
         sum(f.bytes) FILTER (WHERE starts_with(f.rel_path, b.batch || '/metadata/')) AS metadata_bytes,
         sum(f.bytes) FILTER (WHERE starts_with(f.rel_path, b.batch || '/meta_masks/')) AS masks_bytes
  FROM lts_batch_filter b
  LEFT JOIN files f ON f.location = b.location AND starts_with(f.rel_path, b.batch || '/')
  WHERE b.stage = 'developed'
  GROUP BY b.location, b.batch
)
SELECT p.location AS path, p.batch,
       CAST(p.images AS BIGINT) AS images, CAST(p.metadata AS BIGINT) AS metadata,
       CAST(p.meta_masks AS BIGINT) AS meta_masks,
       least(p.images, p.metadata, p.meta_masks) = greatest(p.images, p.metadata, p.meta_masks) AS HasMatching,
       u.UnProcessed,
       t.format_type AS FormatType,
       coalesce(CAST(p.images_bytes AS DOUBLE) / 1073741824.0, 0.0) AS ImagesFolderSizeGiB,
       coalesce(CAST(p.metadata_bytes AS DOUBLE) / 1073741824.0, 0.0) AS MetadataFolderSizeGiB,
       coalesce(CAST(p.masks_bytes AS DOUBLE) / 1073741824.0, 0.0) AS MetaMasksFolderSizeGiB
FROM per_copy p
JOIN lts_unprocessed_flag u ON u.path = p.location AND u.batch = p.batch
JOIN format_type t ON t.stage = 'developed' AND t.location = p.location AND t.batch = p.batch
