-- uses: listing_parse
WITH keyed AS (
  SELECT stage, path, size_bytes,
         list_filter(string_split(path, '/'), lambda x: x <> '')[1] AS batch
  FROM listing_parse
)
SELECT stage, path, batch, string_split(batch, '_')[1] AS state, size_bytes
FROM keyed
WHERE len(string_split(batch, '_')) = 2
  AND regexp_matches(string_split(batch, '_')[2], '^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$')
  AND try_strptime(string_split(batch, '_')[2], '%Y-%m-%d') IS NOT NULL
