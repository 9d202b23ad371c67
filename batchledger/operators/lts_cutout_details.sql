-- uses: _entries, lts_batch_filter, format_type
WITH files AS (
  SELECT location, parent, name, coalesce(size_bytes, 0) AS bytes
  FROM _entries WHERE stage = 'cutouts' AND NOT is_dir
), per_copy AS (
  SELECT b.location, b.batch,
         count(*) FILTER (WHERE f.name LIKE '%.jpg') AS jpg_count,
         count(*) FILTER (WHERE f.name LIKE '%.json') AS json_count,
         count(*) FILTER (WHERE f.name LIKE '%\_mask.png' ESCAPE '\') AS mask_count,
         count(*) FILTER (WHERE f.name LIKE '%.png') AS all_png,
         sum(f.bytes) FILTER (WHERE f.name LIKE '%.jpg') AS jpg_bytes,
         sum(f.bytes) FILTER (WHERE f.name LIKE '%.json') AS json_bytes,
         sum(f.bytes) FILTER (WHERE f.name LIKE '%.png' AND NOT contains(f.name, '_mask')) AS png_bytes,
         sum(f.bytes) FILTER (WHERE f.name LIKE '%.png' AND contains(f.name, '_mask')) AS mask_bytes
  FROM lts_batch_filter b
  LEFT JOIN files f ON f.location = b.location AND f.parent = b.batch
  WHERE b.stage = 'cutouts'
  GROUP BY b.location, b.batch
)
SELECT p.location AS path, p.batch,
       CAST(p.jpg_count AS BIGINT) AS jpg_count, CAST(p.all_png - p.mask_count AS BIGINT) AS png_count,
       CAST(p.json_count AS BIGINT) AS json_count, CAST(p.mask_count AS BIGINT) AS mask_count,
       least(p.jpg_count, p.all_png - p.mask_count, p.json_count, p.mask_count)
         = greatest(p.jpg_count, p.all_png - p.mask_count, p.json_count, p.mask_count) AS HasMatching,
       t.format_type AS FormatType,
       coalesce(CAST(p.jpg_bytes AS DOUBLE) / 1073741824.0, 0.0) AS jpg_size_gib,
       coalesce(CAST(p.png_bytes AS DOUBLE) / 1073741824.0, 0.0) AS png_size_gib,
       coalesce(CAST(p.json_bytes AS DOUBLE) / 1073741824.0, 0.0) AS json_size_gib,
       coalesce(CAST(p.mask_bytes AS DOUBLE) / 1073741824.0, 0.0) AS mask_size_gib
FROM per_copy p
JOIN format_type t ON t.stage = 'cutouts' AND t.location = p.location AND t.batch = p.batch
