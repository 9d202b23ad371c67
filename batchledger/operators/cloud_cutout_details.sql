-- uses: _cloud_files
WITH kinds AS (
  SELECT batch, size_bytes,
         CASE WHEN lower(path) LIKE '%.jpg' THEN 'jpg'
              WHEN lower(path) LIKE '%.json' THEN 'json'
              WHEN lower(path) LIKE '%\_mask.png' ESCAPE '\' THEN 'mask'
              WHEN lower(path) LIKE '%.png' THEN 'png' END AS kind
  FROM _cloud_files WHERE stage = 'cutouts'
)
SELECT 'azure' AS path, batch,
       CAST(count(*) FILTER (WHERE kind = 'jpg') AS BIGINT) AS jpg_count,
       CAST(count(*) FILTER (WHERE kind = 'png') AS BIGINT) AS png_count,
       CAST(count(*) FILTER (WHERE kind = 'json') AS BIGINT) AS json_count,
       CAST(count(*) FILTER (WHERE kind = 'mask') AS BIGINT) AS mask_count,
       coalesce(CAST(sum(size_bytes) FILTER (WHERE kind = 'jpg') AS DOUBLE) / 1073741824.0, 0.0) AS jpg_size_gib,
       coalesce(CAST(sum(size_bytes) FILTER (WHERE kind = 'png') AS DOUBLE) / 1073741824.0, 0.0) AS png_size_gib,
       coalesce(CAST(sum(size_bytes) FILTER (WHERE kind = 'json') AS DOUBLE) / 1073741824.0, 0.0) AS json_size_gib,
       coalesce(CAST(sum(size_bytes) FILTER (WHERE kind = 'mask') AS DOUBLE) / 1073741824.0, 0.0) AS mask_size_gib
FROM kinds GROUP BY batch
