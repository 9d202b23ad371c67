-- uses: site_allowlist
WITH cloud AS (
  SELECT stage, path, min(batch) AS batch, max(size_bytes) AS size_bytes FROM site_allowlist GROUP BY stage, path
), archived AS (
  SELECT DISTINCT stage, rel_path FROM archive_entries WHERE NOT is_dir
)
SELECT c.stage, c.batch, c.path, c.size_bytes
FROM cloud c
WHERE NOT EXISTS (SELECT 1 FROM archived a WHERE a.stage = c.stage AND a.rel_path = c.path)
