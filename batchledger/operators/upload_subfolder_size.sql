-- uses: _entries, lts_batch_filter
SELECT b.location, b.batch,
       coalesce(CAST(sum(coalesce(e.size_bytes, 0)) AS DOUBLE) / 1073741824.0, 0.0) AS subfolder_gib
FROM lts_batch_filter b
LEFT JOIN _entries e
  ON e.location = b.location AND e.stage = b.stage AND e.top = b.batch AND NOT e.is_dir
 AND len(list_filter(string_split(e.rel_path, '/'), lambda x: x <> '')) >= 3
WHERE b.stage = 'uploads'
GROUP BY b.location, b.batch
