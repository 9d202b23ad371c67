-- uses: _cloud_files, cloud_processed_flag
WITH files AS (
  SELECT batch, size_bytes,
         CASE WHEN len(segs) >= 3 THEN lower(segs[2]) END AS f1,
         CASE WHEN len(segs) >= 4 THEN lower(segs[3]) END AS f2,
         regexp_extract(segs[-1], '(?s)^.+(\.[^.]+)$', 1) AS ext
  FROM _cloud_files WHERE stage = 'developed'
), kinds AS (
  SELECT batch, size_bytes,
         coalesce(f1 = 'images' AND ext = '.jpg', false) AS is_image,
         coalesce(f1 = 'metadata' AND ext = '.json', false) AS is_meta,
         coalesce(f1 = 'meta_masks' AND f2 = 'semantic_masks' AND ext = '.png', false) AS is_mask
  FROM files
)
SELECT 'azure' AS path, k.batch,
       CAST(count(*) FILTER (WHERE is_image) AS BIGINT) AS images,
       CAST(count(*) FILTER (WHERE is_meta) AS BIGINT) AS metadata,
       CAST(count(*) FILTER (WHERE is_mask) AS BIGINT) AS meta_masks,
       coalesce(CAST(sum(size_bytes) FILTER (WHERE is_image) AS DOUBLE) / 1073741824.0, 0.0) AS ImagesFolderSizeGiB,
       coalesce(CAST(sum(size_bytes) FILTER (WHERE is_meta) AS DOUBLE) / 1073741824.0, 0.0) AS MetadataFolderSizeGiB,
       coalesce(CAST(sum(size_bytes) FILTER (WHERE is_mask) AS DOUBLE) / 1073741824.0, 0.0) AS MetaMasksFolderSizeGiB,
       NOT any_value(p.processed) AS UnProcessed
FROM kinds k JOIN cloud_processed_flag p ON p.stage = 'developed' AND p.batch = k.batch
GROUP BY k.batch
