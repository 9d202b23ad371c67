-- uses: _entries, lts_batch_filter
SELECT b.stage, b.location, b.batch, min(e.rel_path) AS rel_path
FROM lts_batch_filter b
JOIN _entries e ON e.location = b.location AND e.stage = b.stage AND NOT e.is_dir AND e.name LIKE '%.json'
 AND e.parent = CASE b.stage WHEN 'developed' THEN b.batch || '/metadata' ELSE b.batch END
WHERE b.stage IN ('developed', 'cutouts')
GROUP BY b.stage, b.location, b.batch
