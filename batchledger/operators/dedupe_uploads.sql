-- uses: lts_upload_details
SELECT path, batch, raw_count, jpg_count, developed_lts_loc, totalSizeGiB, IsPreprocessed
FROM (SELECT *, count(*) OVER (PARTITION BY batch) AS copies FROM lts_upload_details) t
WHERE copies = 1 OR path = developed_lts_loc
