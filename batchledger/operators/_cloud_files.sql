-- uses: site_allowlist
-- Files that reach the cloud details, with their non-empty path segments.
SELECT stage, path, batch, state, size_bytes,
       list_filter(string_split(path, '/'), lambda x: x <> '') AS segs
FROM site_allowlist
WHERE stage <> 'developed'
   OR list_has_any(string_split(path, '/'), ['images', 'autosfm', 'metadata', 'meta_masks'])
