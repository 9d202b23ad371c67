-- uses:
-- Text before the second '/' of every raw line, or the whole line.
SELECT DISTINCT container,
       CASE WHEN length(line) - length(replace(line, '/', '')) >= 2
            THEN array_to_string(string_split(line, '/')[1:2], '/')
            ELSE line END AS prefix
FROM object_listing
