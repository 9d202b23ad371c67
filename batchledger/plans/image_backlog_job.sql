-- uses: site_allowlist, lts_batch_filter, path_decompose
WITH files AS (
  SELECT 'azure' AS location, NULL AS location_rank, stage, path, batch FROM site_allowlist
  UNION
  SELECT location, location_rank, e.stage, rel_path, batch
  FROM archive_entries e JOIN archive_locations USING (location) JOIN lts_batch_filter f USING (location, stage)
  WHERE NOT is_dir AND split_part(rel_path, '/', 1) = f.batch
), kinds AS (
  SELECT DISTINCT batch, stem, location, location_rank,
         CASE WHEN stage = 'uploads' THEN CASE WHEN lower(extension) IN ('.arw', '.raw') THEN 'raw' END
              WHEN stage <> 'developed' THEN NULL
              WHEN segments[2] = 'images' AND depth > 2 AND extension = '.jpg' THEN 'developed'
              WHEN segments[2] = 'metadata' AND depth > 2 AND extension = '.json' THEN 'metadata'
              WHEN segments[2:3] = ['meta_masks', 'semantic_masks'] AND depth > 3 AND extension = '.png' THEN 'mask' END AS kind
  FROM files JOIN path_decompose USING (location, stage, path)
)
SELECT batch, stem AS image,
       coalesce(list(location ORDER BY location_rank NULLS LAST) FILTER (kind = 'raw'), []) AS raw_on,
       bool_or(kind = 'developed') AS developed, bool_or(kind = 'metadata') AS metadata, bool_or(kind = 'mask') AS mask
FROM kinds WHERE kind IS NOT NULL
GROUP BY batch, stem HAVING count(DISTINCT kind) < 4
