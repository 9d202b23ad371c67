-- uses: _entries, lts_batch_filter
SELECT b.location AS path, b.batch,
       NOT (EXISTS (SELECT 1 FROM _entries e WHERE e.location = b.location AND e.stage = 'developed'
                    AND e.is_dir AND e.rel_path = b.batch || '/metadata')
        AND EXISTS (SELECT 1 FROM _entries e WHERE e.location = b.location AND e.stage = 'developed'
                    AND e.is_dir AND e.rel_path = b.batch || '/meta_masks/semantic_masks')) AS UnProcessed
FROM lts_batch_filter b
WHERE b.stage = 'developed'
