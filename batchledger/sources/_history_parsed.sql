-- uses:
-- Lines of earlier listings that parse, repeats kept.
WITH raw AS (
  SELECT run_date, CASE container WHEN 'field-uploads' THEN 'uploads' WHEN 'field-developed-images' THEN 'developed'
                   WHEN 'field-cutouts' THEN 'cutouts' END AS stage,
         replace(line, 'INFO: ', '') AS line
  FROM listing_history WHERE run_date < DATE '2025-06-30'
), split AS (
  SELECT run_date, stage, trim(split_part(line, ';', 1)) AS path,
         regexp_extract(trim(split_part(line, ';', 2)), '^Content Length: ([0-9]+(\.[0-9]+)?) (B|KiB|MiB|GiB|TiB)$', 1) AS number,
         regexp_extract(trim(split_part(line, ';', 2)), '^Content Length: ([0-9]+(\.[0-9]+)?) (B|KiB|MiB|GiB|TiB)$', 3) AS unit
  FROM raw
  WHERE stage IS NOT NULL AND trim(line) <> '' AND NOT contains(line, 'azcopy') AND length(line) - length(replace(line, ';', '')) = 1
)
SELECT run_date, stage, path,
       CAST(CAST(number AS DECIMAL(24, 6)) * CAST(power(1024, list_position(['B', 'KiB', 'MiB', 'GiB', 'TiB'], unit) - 1) AS DECIMAL(14, 0))
            AS DECIMAL(38, 2)) AS size_bytes
FROM split WHERE unit <> ''
