-- uses: _entries, lts_batch_filter
WITH dirs AS (
  SELECT e.location, e.stage, e.rel_path
  FROM _entries e JOIN lts_batch_filter b
    ON e.location = b.location AND e.stage = b.stage AND e.top = b.batch
  WHERE e.is_dir
), files AS (
  SELECT location, stage, rel_path, top, coalesce(size_bytes, 0) AS bytes FROM _entries WHERE NOT is_dir
)
SELECT d.location, d.stage, d.rel_path,
       coalesce(CAST(sum(f.bytes) AS DOUBLE) / 1073741824.0, 0.0) AS size_gib
FROM dirs d LEFT JOIN files f
  ON f.location = d.location AND f.stage = d.stage AND f.top = split_part(d.rel_path, '/', 1)
 AND starts_with(f.rel_path, d.rel_path || '/')
GROUP BY d.location, d.stage, d.rel_path
