-- uses: _cloud_files
SELECT stage, batch, bool_or(list_has_any(segs, ['autosfm', 'metadata', 'meta_masks'])) AS processed
FROM _cloud_files
GROUP BY stage, batch
