-- uses: _cloud_files
SELECT stage, batch, string_split(batch, '_')[1] AS state,
       list({'name': regexp_extract(path, '(?s)^/*[^/]+/(.*)$', 1),
             'size_gib': CAST(size_bytes AS DOUBLE) / 1073741824.0}
            ORDER BY regexp_extract(path, '(?s)^/*[^/]+/(.*)$', 1), size_bytes) AS files,
       CAST(count(*) AS BIGINT) AS file_count,
       CAST(sum(size_bytes) AS DOUBLE) / 1073741824.0 AS total_size_gib,
       bool_or(list_has_any(segs, ['autosfm', 'metadata', 'meta_masks'])) AS has_processed_folders
FROM _cloud_files
GROUP BY stage, batch
