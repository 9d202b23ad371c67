-- uses: site_allowlist
SELECT path, batch, state, size_bytes
FROM site_allowlist
WHERE stage = 'developed'
  AND list_has_any(string_split(path, '/'), ['images', 'autosfm', 'metadata', 'meta_masks'])
