-- uses: site_allowlist, listing_clean
WITH readings AS (
  SELECT location, stage, rel_path, last(size_bytes ORDER BY checked_at, size_bytes) AS size_bytes
  FROM archive_checks WHERE size_bytes IS NOT NULL GROUP BY location, stage, rel_path
), walked AS (
  SELECT location, stage, rel_path, max(size_bytes) AS size_bytes
  FROM archive_entries WHERE NOT is_dir GROUP BY location, stage, rel_path
), copies AS (
  SELECT w.stage, w.rel_path, coalesce(r.size_bytes, w.size_bytes) AS size_bytes
  FROM walked w LEFT JOIN readings r ON r.location = w.location AND r.stage = w.stage AND r.rel_path = w.rel_path
), printed AS (
  SELECT stage, trim(split_part(line, ';', 1)) AS path,
         regexp_extract(line, '([0-9]+)(\.([0-9]+))? ([A-Za-z]+)\s*$', ['whole', 'point', 'fraction', 'unit']) AS p
  FROM listing_clean
), listed AS (
  SELECT a.stage, a.batch, a.path, a.size_bytes,
         power(1024, list_position(['B', 'KiB', 'MiB', 'GiB', 'TiB'], p.unit) - 1) AS factor,
         power(10, -length(p.fraction)) / 2 AS half, CAST(p.whole || '.' || p.fraction || '0' AS DOUBLE) AS number
  FROM site_allowlist a JOIN printed ON printed.stage = a.stage AND printed.path = a.path
), files AS (
  SELECT l.stage, l.batch, l.path, max(l.size_bytes) AS size_bytes, count(c.rel_path) = 0 AS missing,
         coalesce(bool_or(abs(c.size_bytes - l.number * l.factor) <= l.half * l.factor + 0.005), false) AS intact
  FROM listed l LEFT JOIN copies c ON c.stage = l.stage AND c.rel_path = l.path
  GROUP BY l.stage, l.batch, l.path
)
SELECT stage, batch, CAST(count(*) AS BIGINT) AS files, CAST(count(*) FILTER (missing) AS BIGINT) AS missing,
       CAST(count(*) FILTER (NOT missing AND NOT intact) AS BIGINT) AS damaged,
       CAST(sum(size_bytes) AS DOUBLE) / 1073741824.0 AS size_gib, bool_and(intact) AS releasable
FROM files GROUP BY stage, batch
