-- uses: developed_folder_filter
WITH files AS (
  SELECT batch, path, max(size_bytes) AS size_bytes, list_filter(string_split(path, '/'), lambda x: x <> '') AS segs
  FROM developed_folder_filter GROUP BY batch, path
), placed AS (
  SELECT *, regexp_extract(segs[-1], '(?s)^.+(\.[^.]+)$', 1) AS extension,
         CASE WHEN len(segs) > 2 THEN lower(segs[2]) ELSE '' END AS f1,
         CASE WHEN len(segs) > 3 THEN lower(segs[3]) ELSE '' END AS f2
  FROM files
)
SELECT f1 AS folder, extension, CAST(count(*) AS BIGINT) AS files, CAST(count(DISTINCT batch) AS BIGINT) AS batches,
       CAST(sum(size_bytes) AS DOUBLE) / 1073741824.0 AS size_gib
FROM placed
WHERE NOT ((f1 = 'images' AND extension = '.jpg') OR (f1 = 'raw_images' AND extension IN ('.arw', '.raw'))
        OR (f1 = 'metadata' AND extension = '.json')
        OR (f1 = 'meta_masks' AND f2 = 'semantic_masks' AND extension = '.png'))
GROUP BY f1, extension
