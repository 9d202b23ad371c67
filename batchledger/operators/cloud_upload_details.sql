-- uses: _cloud_files, preprocessed_batches
WITH counts AS (
  SELECT batch,
         count(*) FILTER (WHERE lower(path) LIKE '%.arw') AS n_arw,
         count(*) FILTER (WHERE lower(path) LIKE '%.raw') AS n_raw,
         count(*) FILTER (WHERE lower(path) LIKE '%.jpg') AS n_jpg,
         sum(size_bytes) AS bytes
  FROM _cloud_files WHERE stage = 'uploads' GROUP BY batch
)
SELECT 'azure' AS path, batch,
       CAST(CASE WHEN n_arw > 0 THEN n_arw ELSE n_raw END AS BIGINT) AS raw_count,
       CAST(n_jpg AS BIGINT) AS jpg_count,
       coalesce(CAST(bytes AS DOUBLE) / 1073741824.0, 0.0) AS totalSizeGiB,
       batch IN (SELECT batch FROM preprocessed_batches) AS IsPreprocessed
FROM counts
