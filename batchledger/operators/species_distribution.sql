-- uses:
WITH copies AS (
  SELECT l.location_rank, s.rel_path, split_part(s.rel_path, '/', 1) AS batch,
         CASE WHEN json_valid(content) AND NOT starts_with(content, chr(65279)) THEN content END AS content
  FROM sidecar_files s JOIN archive_locations l ON l.location = s.location
  WHERE s.stage = 'cutouts' AND regexp_matches(split_part(s.rel_path, '/', 1), '^[A-Z]{2}_[0-9]{4}-[0-9]{2}-[0-9]{2}$')
), labels AS (
  SELECT location_rank, rel_path, batch,
         CASE WHEN json_type(content, '$.species.label') = 'VARCHAR' THEN json_extract_string(content, '$.species.label') END AS label
  FROM copies
), crops AS (
  SELECT batch, rel_path,
         coalesce(first(label ORDER BY location_rank) FILTER (WHERE label IS NOT NULL), 'unknown') AS species
  FROM labels GROUP BY batch, rel_path
)
SELECT left(batch, 2) AS state, species, CAST(count(*) AS BIGINT) AS crops, CAST(count(DISTINCT batch) AS BIGINT) AS batches
FROM crops GROUP BY 1, 2
