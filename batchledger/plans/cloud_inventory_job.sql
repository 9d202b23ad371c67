-- uses: _cloud_files
SELECT stage, batch, CAST(count(DISTINCT path) AS BIGINT) AS file_count,
       coalesce(CAST(sum(size_bytes) AS DOUBLE) / 1073741824.0, 0.0) AS size_gib
FROM (SELECT DISTINCT stage, batch, path, size_bytes FROM _cloud_files)
GROUP BY stage, batch
