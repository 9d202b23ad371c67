-- uses: _entries, lts_batch_filter
SELECT b.stage, b.location, b.batch,
       CAST(count(e.rel_path) AS BIGINT) AS file_count,
       coalesce(CAST(sum(coalesce(e.size_bytes, 0)) AS DOUBLE) / 1073741824.0, 0.0) AS size_gib
FROM lts_batch_filter b
LEFT JOIN _entries e ON e.location = b.location AND e.stage = b.stage AND NOT e.is_dir
 AND e.top = b.batch AND contains(e.rel_path, '/')
GROUP BY b.stage, b.location, b.batch
