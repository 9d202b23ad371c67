-- uses: lts_batch_filter
WITH readings AS (
  SELECT location, stage, rel_path, last(size_bytes ORDER BY checked_at, size_bytes) AS size_bytes
  FROM archive_checks WHERE size_bytes IS NOT NULL GROUP BY location, stage, rel_path
), files AS (
  SELECT e.location, e.stage, e.rel_path, split_part(e.rel_path, '/', 1) AS batch, coalesce(any_value(r.size_bytes), max(e.size_bytes)) AS size_bytes
  FROM archive_entries e LEFT JOIN readings r USING (location, stage, rel_path)
  WHERE NOT e.is_dir AND contains(e.rel_path, '/') GROUP BY e.location, e.stage, e.rel_path
), copies AS (
  SELECT stage, batch, location, any_value(location_rank) AS location_rank, count(rel_path) AS files, sum(size_bytes) AS bytes
  FROM lts_batch_filter JOIN archive_locations USING (location) LEFT JOIN files USING (stage, batch, location)
  GROUP BY stage, batch, location
), covers AS (
  SELECT a.stage, a.batch, a.location, b.location AS keeper, a.location_rank AS rank, b.location_rank AS keeper_rank
  FROM copies a JOIN copies b ON b.stage = a.stage AND b.batch = a.batch AND b.location <> a.location
  WHERE a.files = (SELECT count(*) FROM files x JOIN files y USING (stage, rel_path, size_bytes)
                   WHERE x.stage = a.stage AND x.batch = a.batch AND x.location = a.location AND y.location = b.location)
), gone AS (
  SELECT DISTINCT stage, batch, location FROM covers c
  WHERE keeper_rank < rank OR NOT EXISTS (
    SELECT 1 FROM covers d WHERE d.stage = c.stage AND d.batch = c.batch AND d.location = c.keeper AND d.keeper = c.location)
)
SELECT stage, location, batch, arg_min(keeper, keeper_rank) AS kept_on, any_value(files) AS files,
       CAST(coalesce(any_value(bytes), 0) AS DOUBLE) / 1073741824.0 AS size_gib
FROM covers JOIN gone USING (stage, batch, location) JOIN copies USING (stage, batch, location)
WHERE (stage, batch, keeper) NOT IN (SELECT (stage, batch, location) FROM gone)
GROUP BY stage, location, batch
