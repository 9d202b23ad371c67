-- uses: _listing_lines
SELECT DISTINCT stage, replace(line, 'INFO: ', '') AS line
FROM _listing_lines
WHERE NOT regexp_matches(replace(line, 'INFO: ', ''), '^[\s\pZ\x{0085}\x{001C}-\x{001F}]*$')
  AND NOT contains(replace(line, 'INFO: ', ''), 'azcopy')
