-- uses: sample_sidecar, lts_batch_filter
WITH sampled AS (
  SELECT s.stage, s.location, s.batch, f.content,
         CASE s.stage WHEN 'developed' THEN 'annotations' ELSE 'validated' END AS key
  FROM sample_sidecar s
  LEFT JOIN sidecar_files f ON f.location = s.location AND f.stage = s.stage AND f.rel_path = s.rel_path
), typed AS (
  SELECT stage, location, batch, key, content,
         content IS NOT NULL AND content <> '' AND NOT starts_with(content, chr(65279))
           AND json_valid(content) AS valid
  FROM sampled
), objects AS (
  SELECT stage, location, batch, key, content,
         CASE WHEN valid THEN json_type(content) = 'OBJECT' ELSE false END AS is_object
  FROM typed
)
SELECT b.stage, b.location, b.batch,
       coalesce(CASE WHEN o.is_object THEN
                  CASE WHEN list_contains(json_keys(o.content), o.key) THEN 'new' ELSE 'old' END
                END, 'unknown') AS format_type
FROM lts_batch_filter b
LEFT JOIN objects o ON o.stage = b.stage AND o.location = b.location AND o.batch = b.batch
WHERE b.stage IN ('developed', 'cutouts')
