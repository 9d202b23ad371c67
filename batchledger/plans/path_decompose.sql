-- uses: listing_parse
WITH paths AS (
  SELECT 'azure' AS location, stage, path FROM listing_parse
  UNION
  SELECT location, stage, rel_path FROM archive_entries
), parts AS (
  SELECT location, stage, path, list_filter(string_split(path, '/'), lambda x: x <> '') AS segments
  FROM paths
), named AS (
  SELECT *, segments[-1] AS file_name FROM parts
)
SELECT location, stage, path, segments, CAST(len(segments) AS INTEGER) AS depth, file_name,
       left(file_name, length(file_name) - length(regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1))) AS stem,
       regexp_extract(file_name, '(?s)^.+(\.[^.]+)$', 1) AS extension
FROM named
