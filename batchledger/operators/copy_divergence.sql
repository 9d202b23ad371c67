-- uses: _entries, lts_batch_filter
WITH held AS (
  SELECT b.stage, b.batch, b.location, l.location_rank
  FROM lts_batch_filter b JOIN archive_locations l USING (location)
), multi AS (
  SELECT stage, batch, count(*) AS copies FROM held GROUP BY stage, batch HAVING count(*) >= 2
), files AS (
  SELECT DISTINCT e.stage, h.batch, e.rel_path, h.location, h.location_rank
  FROM _entries e JOIN held h ON e.location = h.location AND e.stage = h.stage AND e.top = h.batch
  WHERE NOT e.is_dir AND contains(e.rel_path, '/')
)
SELECT f.stage, f.batch, f.rel_path, list(f.location ORDER BY f.location_rank) AS present_on
FROM files f JOIN multi m ON m.stage = f.stage AND m.batch = f.batch
GROUP BY f.stage, f.batch, f.rel_path, m.copies
HAVING count(*) < m.copies
