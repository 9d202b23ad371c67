-- uses: _entries, lts_batch_filter
WITH dev AS (
  SELECT e.rel_path AS batch, arg_min(e.location, l.location_rank) AS developed_lts_loc
  FROM _entries e JOIN archive_locations l USING (location)
  WHERE e.stage = 'developed' AND NOT contains(e.rel_path, '/')
  GROUP BY e.rel_path
)
SELECT b.location AS path, b.batch, d.developed_lts_loc, d.developed_lts_loc IS NOT NULL AS IsPreprocessed
FROM lts_batch_filter b LEFT JOIN dev d USING (batch)
WHERE b.stage = 'uploads'
