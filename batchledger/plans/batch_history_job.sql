-- uses: listing_parse, _history_parsed
WITH lines AS (
  SELECT run_date, stage, path FROM _history_parsed
  UNION ALL SELECT DATE '2025-06-30', stage, path FROM listing_parse
), runs AS (
  SELECT run_date, row_number() OVER (ORDER BY run_date) AS run, lead(run_date) OVER (ORDER BY run_date) AS next_date
  FROM (SELECT run_date FROM listing_history WHERE run_date < DATE '2025-06-30' UNION SELECT DATE '2025-06-30')
), used AS (
  SELECT r.run, l.stage, max(l.run_date) AS run_date
  FROM runs r JOIN (SELECT DISTINCT stage, run_date FROM lines) l ON l.run_date <= r.run_date GROUP BY r.run, l.stage
), files AS (
  SELECT DISTINCT run_date, stage, regexp_extract(path, '^/*([^/]+)', 1) AS batch,
         list_has_any(string_split(path, '/'), ['autosfm', 'metadata', 'meta_masks']) AS output
  FROM lines
  WHERE stage = 'uploads' OR (stage = 'developed' AND list_has_any(string_split(path, '/'), ['images', 'autosfm', 'metadata', 'meta_masks']))
), states AS (
  SELECT run, batch,
         CASE WHEN bool_or(stage = 'developed' AND output) THEN 'processed' WHEN bool_or(stage = 'developed') THEN 'unprocessed'
              ELSE 'unpreprocessed' END AS status
  FROM used JOIN files USING (stage, run_date)
  WHERE split_part(batch, '_', 1) IN (SELECT state FROM sites WHERE on_site_list)
    AND regexp_matches(batch, '^[^_]*_[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
    AND try_strptime(split_part(batch, '_', 2), '%Y-%m-%d') IS NOT NULL
  GROUP BY run, batch
), stretches AS (
  SELECT *, run - row_number() OVER (PARTITION BY batch, status ORDER BY run) AS stretch FROM states
), ends AS (
  SELECT batch, status, min(run) AS first_run, max(run) AS last_run FROM stretches GROUP BY batch, status, stretch
)
SELECT batch, status, f.run_date AS valid_from, l.next_date AS valid_to
FROM ends JOIN runs f ON f.run = first_run JOIN runs l ON l.run = last_run
