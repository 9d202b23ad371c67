-- uses: reconcile_uploads, reconcile_developed, reconcile_cutouts
WITH keys AS (
  SELECT batch FROM reconcile_uploads UNION SELECT batch FROM reconcile_developed
  UNION SELECT batch FROM reconcile_cutouts
)
SELECT k.batch,
       CASE WHEN d.batch IS NOT NULL THEN d.path_lts IS NOT NULL WHEN u.batch IS NOT NULL THEN false END AS developed_lts,
       CASE WHEN d.batch IS NOT NULL THEN d.path_az IS NOT NULL WHEN u.batch IS NOT NULL THEN false END AS developed_azure,
       CASE WHEN d.batch IS NOT NULL THEN NOT coalesce(d.UnProcessed_lts, d.UnProcessed_az)
            WHEN u.batch IS NOT NULL THEN false END AS processed,
       split_part(k.batch, '_', 1) AS state,
       regexp_extract(k.batch, '(?s)^[^_]*_(.*)$', 1) AS date,
       CASE WHEN d.batch IS NOT NULL THEN CASE WHEN d.images_lts > 0 THEN d.images_lts ELSE d.images_az END END AS developed_jpgs,
       CASE WHEN u.batch IS NOT NULL THEN CASE WHEN u.path_lts IS NOT NULL THEN u.raw_count_lts ELSE u.raw_count_az END END AS upload_raws,
       CASE WHEN u.batch IS NOT NULL THEN u.path_lts IS NOT NULL AND u.path_lts <> 'azure' END AS upload_lts,
       CASE WHEN u.batch IS NOT NULL THEN u.path_az IS NOT NULL END AS upload_azure,
       CASE WHEN c.batch IS NOT NULL THEN c.path_lts IS NOT NULL END AS cutouts_lts,
       CASE WHEN c.batch IS NOT NULL THEN c.path_az IS NOT NULL END AS cutouts_azure
FROM keys k
LEFT JOIN reconcile_uploads u ON u.batch = k.batch
LEFT JOIN reconcile_developed d ON d.batch = k.batch
LEFT JOIN reconcile_cutouts c ON c.batch = k.batch
