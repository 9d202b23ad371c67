-- uses: _entries
SELECT location, stage, rel_path AS name
FROM _entries
WHERE is_dir AND NOT contains(rel_path, '/') AND rel_path <> ''
  AND NOT regexp_matches(rel_path, '^[A-Z]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}$')
