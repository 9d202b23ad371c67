-- uses: _entries, lts_batch_filter
WITH crops AS (
  SELECT e.location, b.batch,
         CASE WHEN e.name LIKE '%\_mask.png' ESCAPE '\' THEN left(e.name, length(e.name) - 9)
              WHEN e.name LIKE '%.jpg' THEN left(e.name, length(e.name) - 4)
              WHEN e.name LIKE '%.png' THEN left(e.name, length(e.name) - 4)
              WHEN e.name LIKE '%.json' THEN left(e.name, length(e.name) - 5) END AS stem,
         CASE WHEN e.name LIKE '%\_mask.png' ESCAPE '\' THEN 'mask'
              WHEN e.name LIKE '%.jpg' THEN 'jpg'
              WHEN e.name LIKE '%.png' THEN 'png'
              WHEN e.name LIKE '%.json' THEN 'json' END AS kind
  FROM lts_batch_filter b
  JOIN _entries e ON e.location = b.location AND e.stage = 'cutouts' AND NOT e.is_dir AND e.parent = b.batch
  WHERE b.stage = 'cutouts'
), stems AS (
  SELECT location, batch, stem, list(DISTINCT kind) AS kinds FROM crops WHERE kind IS NOT NULL
  GROUP BY location, batch, stem
)
SELECT s.location, s.batch, 'missing_' || k.kind AS kind, s.stem
FROM stems s CROSS JOIN (VALUES ('jpg'), ('png'), ('json'), ('mask')) AS k(kind)
WHERE NOT list_contains(s.kinds, k.kind)
