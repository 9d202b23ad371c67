-- uses: lifecycle_classes, _cloud_files
WITH classes(lifecycle, position) AS (
  VALUES ('unpreprocessed', 1), ('preprocessed', 2), ('unprocessed', 3), ('processed', 4)
), upload_bytes AS (
  SELECT batch, sum(size_bytes) AS bytes FROM _cloud_files WHERE stage = 'uploads' GROUP BY batch
), per_class AS (
  SELECT l.lifecycle, count(*) AS n, sum(u.bytes) AS bytes
  FROM lifecycle_classes l LEFT JOIN upload_bytes u USING (batch)
  GROUP BY l.lifecycle
)
SELECT c.lifecycle, CAST(coalesce(p.n, 0) AS BIGINT) AS batch_count,
       coalesce(CAST(p.bytes AS DOUBLE) / 1073741824.0, 0.0) / 1024.0 AS size_tib
FROM classes c LEFT JOIN per_class p USING (lifecycle)
