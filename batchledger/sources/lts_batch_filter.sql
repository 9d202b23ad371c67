-- uses: _entries
SELECT location, stage, rel_path AS batch, split_part(rel_path, '_', 1) AS state,
       regexp_extract(rel_path, '(?s)^[^_]*_(.*)$', 1) AS date
FROM _entries
WHERE is_dir AND NOT contains(rel_path, '/') AND rel_path <> ''
  AND regexp_matches(rel_path, '^[A-Z]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}$')
