-- uses:
-- Archive entries of listed mounts, repeats counted once, with parent and name.
SELECT location, stage, rel_path, bool_or(is_dir) AS is_dir, max(size_bytes) AS size_bytes,
       regexp_extract(rel_path, '(?s)^(.*)/[^/]*$', 1) AS parent,
       regexp_extract(rel_path, '(?s)([^/]*)$', 1) AS name,
       split_part(rel_path, '/', 1) AS top
FROM archive_entries
WHERE location IN (SELECT location FROM archive_locations)
GROUP BY location, stage, rel_path
