-- uses: _entries, upload_count_scope, developed_location, lts_batch_filter
WITH counted AS (
  SELECT s.location, s.batch,
         count(*) FILTER (WHERE e.name LIKE '%.arw' OR e.name LIKE '%.ARW') AS arw,
         count(*) FILTER (WHERE e.name LIKE '%.raw' OR e.name LIKE '%.RAW') AS raw,
         count(*) FILTER (WHERE e.name LIKE '%.jpg' OR e.name LIKE '%.JPG') AS jpg
  FROM upload_count_scope s
  JOIN _entries e ON e.location = s.location AND e.stage = 'uploads' AND e.rel_path = s.rel_path
  GROUP BY s.location, s.batch
), sizes AS (
  SELECT b.location, b.batch, sum(coalesce(e.size_bytes, 0)) AS bytes
  FROM lts_batch_filter b
  JOIN _entries e ON e.location = b.location AND e.stage = b.stage AND NOT e.is_dir
   AND starts_with(e.rel_path, b.batch || '/')
  WHERE b.stage = 'uploads'
  GROUP BY b.location, b.batch
)
SELECT d.path, d.batch,
       CAST(CASE WHEN coalesce(c.arw, 0) > 0 THEN c.arw ELSE coalesce(c.raw, 0) END AS BIGINT) AS raw_count,
       CAST(coalesce(c.jpg, 0) AS BIGINT) AS jpg_count,
       d.developed_lts_loc,
       coalesce(CAST(s.bytes AS DOUBLE) / 1073741824.0, 0.0) AS totalSizeGiB,
       d.IsPreprocessed
FROM developed_location d
LEFT JOIN counted c ON c.location = d.path AND c.batch = d.batch
LEFT JOIN sizes s ON s.location = d.path AND s.batch = d.batch
