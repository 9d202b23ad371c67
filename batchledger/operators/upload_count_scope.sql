-- uses: _entries, lts_batch_filter
WITH up AS (
  SELECT location, batch FROM lts_batch_filter WHERE stage = 'uploads'
), subdirs AS (
  SELECT location, parent AS batch, rel_path AS folder
  FROM _entries WHERE stage = 'uploads' AND is_dir AND contains(rel_path, '/')
), flagged AS (
  SELECT u.location, u.batch, EXISTS (
           SELECT 1 FROM subdirs s WHERE s.location = u.location AND s.batch = u.batch) AS has_subdir
  FROM up u
), files AS (
  SELECT location, rel_path, parent FROM _entries WHERE stage = 'uploads' AND NOT is_dir
)
SELECT f.location, u.batch, f.rel_path
FROM flagged u JOIN files f ON f.location = u.location AND f.parent = u.batch
WHERE NOT u.has_subdir
UNION ALL
SELECT f.location, u.batch, f.rel_path
FROM flagged u
JOIN subdirs s ON s.location = u.location AND s.batch = u.batch
JOIN files f ON f.location = s.location AND f.parent = s.folder
WHERE u.has_subdir
