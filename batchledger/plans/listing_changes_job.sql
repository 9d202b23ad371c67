-- uses: listing_parse, _history_parsed
WITH latest AS (
  SELECT stage, max(run_date) AS run_date FROM _history_parsed GROUP BY stage
), old AS (
  SELECT h.stage, h.path, max(h.size_bytes) AS size_bytes
  FROM _history_parsed h JOIN latest l ON l.stage = h.stage AND l.run_date = h.run_date GROUP BY h.stage, h.path
), new AS (
  SELECT stage, path, max(size_bytes) AS size_bytes FROM listing_parse GROUP BY stage, path
), changed AS (
  SELECT coalesce(o.stage, n.stage) AS stage, coalesce(o.path, n.path) AS path,
         CASE WHEN o.path IS NULL THEN 'added' WHEN n.path IS NULL THEN 'removed' ELSE 'resized' END AS change,
         o.size_bytes AS old_size_bytes, n.size_bytes AS new_size_bytes
  FROM old o FULL JOIN new n ON o.stage = n.stage AND o.path = n.path
  WHERE o.size_bytes IS DISTINCT FROM n.size_bytes
), keyed AS (
  SELECT *, regexp_extract(path, '^/*([^/]+)', 1) AS batch FROM changed WHERE stage IN (SELECT stage FROM listing_parse)
)
SELECT stage, batch, path, change, old_size_bytes, new_size_bytes,
       EXISTS (SELECT 1 FROM archive_entries e WHERE e.stage = k.stage AND e.rel_path = k.path AND NOT e.is_dir) AS archived
FROM keyed k
WHERE split_part(batch, '_', 1) IN (SELECT state FROM sites WHERE on_site_list)
  AND regexp_matches(batch, '^[^_]*_[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
  AND try_cast(regexp_replace(split_part(batch, '_', 2), '-([0-9])(-|$)', '-0\1\2', 'g') AS DATE) IS NOT NULL
