-- uses: _status_core, version_calendar
WITH days AS (
  SELECT batch, split_part(batch, '_', 1) AS state,
         CASE WHEN regexp_matches(regexp_extract(batch, '(?s)^[^_]*_(.*)$', 1), '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
              THEN CAST(try_strptime(regexp_extract(batch, '(?s)^[^_]*_(.*)$', 1), '%Y-%m-%d') AS DATE) END AS day
  FROM _status_core
)
SELECT d.batch, arg_min(v.version, v.version_rank) AS bbot_version
FROM days d LEFT JOIN version_calendar v
  ON v.state = d.state AND d.day BETWEEN v.start_date AND v.end_date
GROUP BY d.batch
