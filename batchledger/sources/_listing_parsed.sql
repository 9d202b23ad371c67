-- uses: listing_clean
-- Cleaned lines with the parse outcome: reason is null for a parsed line.
WITH split AS (
  SELECT stage, line,
         length(line) - length(replace(line, ';', '')) AS separators,
         regexp_replace(split_part(line, ';', 1), '^\s+|\s+$', '', 'g') AS path,
         regexp_replace(split_part(line, ';', 2), '^\s+|\s+$', '', 'g') AS size_text
  FROM listing_clean
), fields AS (
  SELECT *,
         regexp_matches(size_text, '^Content Length: [0-9]+(\.[0-9]+)? \S+$') AS matched,
         regexp_extract(size_text, '^Content Length: ([0-9]+(\.[0-9]+)?) (\S+)$', 1) AS number,
         regexp_extract(size_text, '^Content Length: ([0-9]+(\.[0-9]+)?) (\S+)$', 3) AS unit
  FROM split
)
SELECT stage, line,
       CASE WHEN separators <> 1 THEN 'separator'
            WHEN NOT matched THEN 'size'
            WHEN unit NOT IN ('B', 'KiB', 'MiB', 'GiB', 'TiB') THEN 'unit'
       END AS reason,
       path,
       CAST(CAST(number AS DECIMAL(24, 6)) * CAST(CASE unit
              WHEN 'B' THEN 1 WHEN 'KiB' THEN 1024 WHEN 'MiB' THEN 1048576
              WHEN 'GiB' THEN 1073741824 WHEN 'TiB' THEN 1099511627776 END AS DECIMAL(14, 0))
            AS DECIMAL(38, 2)) AS size_bytes
FROM fields
