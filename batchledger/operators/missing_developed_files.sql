-- uses: _entries, lts_batch_filter
WITH copies AS (
  SELECT b.location, b.batch,
         EXISTS (SELECT 1 FROM _entries e WHERE e.location = b.location AND e.stage = 'developed' AND e.is_dir
                 AND e.rel_path = b.batch || '/images') AS has_images,
         EXISTS (SELECT 1 FROM _entries e WHERE e.location = b.location AND e.stage = 'developed' AND e.is_dir
                 AND e.rel_path = b.batch || '/metadata') AS has_metadata,
         EXISTS (SELECT 1 FROM _entries e WHERE e.location = b.location AND e.stage = 'developed' AND e.is_dir
                 AND e.rel_path = b.batch || '/meta_masks/semantic_masks') AS has_masks
  FROM lts_batch_filter b WHERE b.stage = 'developed'
), stems AS (
  SELECT e.location, c.batch,
         left(e.name, length(e.name) - length(regexp_extract(e.name, '(?s)^.+(\.[^.]+)$', 1))) AS stem,
         CASE WHEN e.parent = c.batch || '/images' AND e.name LIKE '%.jpg' THEN 'I'
              WHEN e.parent = c.batch || '/metadata' AND e.name LIKE '%.json' THEN 'J'
              WHEN e.parent = c.batch || '/meta_masks/semantic_masks' AND e.name LIKE '%.png' THEN 'M' END AS kind
  FROM _entries e JOIN copies c ON e.location = c.location AND e.top = c.batch
  WHERE e.stage = 'developed' AND NOT e.is_dir
), i AS (SELECT DISTINCT location, batch, stem FROM stems WHERE kind = 'I'),
   j AS (SELECT DISTINCT location, batch, stem FROM stems WHERE kind = 'J'),
   m AS (SELECT DISTINCT location, batch, stem FROM stems WHERE kind = 'M')
SELECT c.location, c.batch, 'missing_images' AS kind, j.stem
FROM copies c JOIN j USING (location, batch)
WHERE c.has_images AND c.has_metadata
  AND NOT EXISTS (SELECT 1 FROM i WHERE i.location = j.location AND i.batch = j.batch AND i.stem = j.stem)
UNION ALL
SELECT c.location, c.batch, 'missing_metadata', i.stem
FROM copies c JOIN i USING (location, batch)
WHERE c.has_images AND c.has_metadata
  AND NOT EXISTS (SELECT 1 FROM j WHERE j.location = i.location AND j.batch = i.batch AND j.stem = i.stem)
UNION ALL
SELECT c.location, c.batch, 'missing_meta_masks', i.stem
FROM copies c JOIN i USING (location, batch)
WHERE c.has_masks
  AND NOT EXISTS (SELECT 1 FROM m WHERE m.location = i.location AND m.batch = i.batch AND m.stem = i.stem)
